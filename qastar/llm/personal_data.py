"""Finding and masking personal data with DataFrame functions only.

Regular expressions propose spans. A check confirms them: the Luhn sum for
card numbers, the remainder by 97 for account numbers, the range of an
address's parts, the count of a phone number's digits. Words near a span
raise its score, and kinds that mean little on their own need such a word.

Patterns are written so that a scan stays linear in the text: runs are
matched possessively, and a match may begin only where a run begins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.llm.inputs import read_table

_LOCAL = "[A-Za-z0-9._%+-]"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Every second digit from the right is doubled; the digits of all must sum to a multiple of ten."""
    digits = F.split(F.reverse(_digits(match)), "")
    def value(d: Column, i: Column) -> Column:
        n = d.cast("int") * (i % 2 + 1)
        return F.when(n > 9, n - 9).otherwise(n)
    total = F.aggregate(F.transform(digits, value), F.lit(0), lambda a, n: a + n)
    return F.length(_digits(match)).between(13, 19) & (total % 10 == 0)


def _mod_97(match: Column) -> Column:
    """The account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a text that every match contains, to skip texts cheaply.
    ``score`` is what a confirmed match is worth without a context word.
    """

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]\\.[0-9]",
         lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "address|host|server|ip"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", "[0-9](?:[ -]?[0-9]){12}",
         _luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "\\+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2} ?[A-Z0-9]", _mod_97, 0.7, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|tax id"),
)
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.5

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once even where lambdas inside ``then`` read it again and again."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array by ``add``. Each pass doubles how far a value has come: log2(n) passes in all."""
    distances = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda d: d < F.size(values))
    return F.aggregate(distances, values, lambda sums, d: F.transform(
        sums, lambda x, i: F.when(i < d, x).otherwise(add(x, F.get(sums, i - d)))))


def _wide(text: Column) -> Column:
    """``text`` in four bytes a code point, so that a place in it is found without reading what lies before."""
    return F.encode(text, "UTF-32")


def _cut(wide: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end`` of a text made ``_wide``."""
    return F.decode(F.substring(wide, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4), "UTF-32")


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind, in order, with code point offsets."""
    # Places follow from the lengths of the matches and of what lies between them.
    parts = F.struct(_wide(text).alias("wide"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"),
                     F.transform(F.split(text, kind.pattern, -1), F.length).alias("skips"))

    def placed(p: Column) -> Column:
        lengths = F.transform(p["matches"], lambda m, i: F.length(m) + F.get(p["skips"], i))
        ends = _with(lengths, lambda values: _running(values, lambda x, y: x + y))
        found = F.zip_with(p["matches"], ends, lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), m.alias("match")))
        return F.transform(F.filter(found, lambda s: kind.confirm(s["match"])), lambda s: scored(p["wide"], s))

    def scored(wide: Column, s: Column) -> Column:
        near = F.lower(F.concat_ws(" ", _cut(wide, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)), s["start"]),
                                   _cut(wide, s["end"], s["end"] + CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.context})"), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score.alias("score"))

    found = F.filter(_with(parts, placed), lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.hint), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def personal_data(text: Column) -> Column:
    """All personal data in ``text``: an array of (kind, start, end, score), by kind as in ``KINDS``, then place.

    Offsets count code points from 0; ``end`` is exclusive. Kinds may
    overlap. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans(text, kind) for kind in KINDS])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each stretch of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named for the first. Texts without
    personal data, null texts and all other columns stay as they are, but
    ``n_chars``, if there is such a column, is counted anew.
    """
    text = F.col("text")
    by_place = F.array_sort(F.transform("__spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    parts = F.struct(_wide(text).alias("wide"), by_place.alias("spans"))

    def replaced(p: Column) -> Column:
        # How far the spans up to each one reach; one that begins before that belongs to an earlier stretch.
        reach = _with(F.transform(p["spans"], lambda s: s["end"]), lambda ends: _running(ends, F.greatest))
        return _with(reach, lambda done: F.concat(
            F.array_join(F.transform(p["spans"], lambda s, i: stretch(p["wide"], s, F.when(i > 0, F.get(done, i - 1)).otherwise(0))), ""),
            _cut(p["wide"], F.element_at(done, -1), F.length(p["wide"]))))

    def stretch(wide: Column, s: Column, before: Column) -> Column:
        return F.when(s["start"] >= before, F.concat(
            _cut(wide, before, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

    masked = _with(parts, replaced)
    out = docs.withColumn("__spans", personal_data(text)).withColumn(
        "text", F.when(F.size("__spans") > 0, masked).otherwise(text)).drop("__spans")
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


BASE_KINDS = ("email", "ip", "card", "phone")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of personal data in every document, the spans, and a hash of the spans of the four base kinds."""
    found = read_table(spark, root, "documents").select("doc_id", personal_data(F.col("text")).alias("spans"))
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
