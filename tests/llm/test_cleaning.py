"""Repetition rules, line dedup, near duplicates and personal data on small texts made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qastar.llm.near_duplicates import (
    NearDuplicateOptions,
    _band_keys,
    drop_near_duplicates,
    near_duplicate_classes,
    signatures,
)
from qastar.llm.personal_data import mask_personal_data, personal_data
from qastar.llm.repetition import RepetitionLimits, drop_repetitive, measure, repetition_report

DOCS = "doc_id long, text string, n_words string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


ODD_ROWS = [(1, None, "x"), (2, "", None), (3, " \n\t ", "x"), (None, prose(1, 60), "x"), (4, prose(2, 60), "x"),
            (4, prose(2, 60), "x"), (5, "word " * 30_000, "x"), (6, "\x85 é　😀", "x")]


def test_repetition_matches_a_plain_count():
    rng = random.Random(3)
    texts = ["\n".join(" ".join(rng.choices(["ab", "c#", "déf", "g", "h|"], k=rng.randint(0, 9))) for _ in range(12))
             for _ in range(60)] + ["", None, "one", "a b c a b c"]
    found = measure(texts, RepetitionLimits())
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = (text or "").split("\n")
        again = [k for k, line in enumerate(lines) if line.strip() and line in lines[:k]]
        assert found["n_words"][i] == len(words)
        assert found["word_chars"][i] == sum(map(len, words))
        assert found["n_symbols"][i] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found["n_repeat_words"][i] == len(repeated)
        assert found["n_dup_lines"][i] == len(again)


def test_repetition_report_and_filter_take_odd_rows(spark):
    docs = spark.createDataFrame(ODD_ROWS, DOCS)
    report = repetition_report(docs).collect()
    assert len(report) == len(ODD_ROWS)
    assert {r.doc_id for r in report if r.kept} == {None, 4}
    kept = drop_repetitive(docs)
    assert kept.columns == docs.columns and kept.count() == 3
    assert drop_repetitive(docs.limit(0)).count() == 0


def words_apart(a: str, b: str, longest: int) -> bool:
    """Whether two lines differ in one word of up to ``longest`` letters at most."""
    a, b = a.split(" "), b.split(" ")
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    return len(a) <= 1 and len(b) <= 1 and all(len(w) <= longest for w in a + b)


def stretch_apart(a: str, b: str, longest: int) -> bool:
    """Whether two lines are equal but for one run of words of up to ``longest`` characters and the sign behind it."""
    a, b = (re.findall(r"[^\W_]*[\W_]", f"{t} ") for t in (a, b))
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    return max(len("".join(a)), len("".join(b))) <= longest + 1


def test_the_pipeline_cuts_near_copies_of_long_lines(spark):
    sentence = prose(900, 40)
    first, second = prose(901, 10), prose(902, 40).split()
    typos = [f"{w}x" if i in (2, 37) else w for i, w in enumerate(second)]
    lines = [sentence, sentence.replace(sentence.split()[20], "changed"),
             f"{first}. {' '.join(second)}.", f"{first}. {' '.join(typos)}."]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.line_dedup(spark, docs, "").collect()} == {0, 2}


def test_near_duplicates_share_a_class(spark):
    base = prose(5, 200).split()
    copies = [(i, " ".join(w if k != 7 * i else "changed" for k, w in enumerate(base)), "x") for i in range(10, 22)]
    rows = [*copies, (50, prose(6, 200), "x"), (51, prose(6, 200).upper(), "x"), (60, prose(7, 200), "x"), (61, "two words", "x"),
            (62, "two words", "x"), *ODD_ROWS]
    docs = spark.createDataFrame(rows, DOCS)
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert {classes[i] for i in range(10, 22)} == {10}
    assert (classes[51], classes[60], classes[62], classes[1], classes[2], classes[3]) == (50, 60, 61, 1, 2, 3)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert set(ids) == {10, 50, 60, 61, 1, 2, 3, 4, 5, 6, None} and ids.count(4) == 2
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def similarity(a: str, b: str) -> float:
    a, b = (Counter(zip(*(t.split()[k:] for k in range(5)))) for t in (a, b))
    return (a & b).total() / (a | b).total()


@pytest.mark.parametrize("groups, length, bands, rows", [(10, 40, 36, 8), (40, 4, 3, 4)])
def test_all_like_texts_that_share_a_band_share_a_class(spark, groups, length, bands, rows):
    options = NearDuplicateOptions(bands=bands, rows=rows)
    docs = []
    for group in range(groups):
        # Each text changes six words of the one before it, so the ends of a group have little in common.
        words = prose(group, 120).split()
        for k in range(length):
            docs.append((1000 * group + k, " ".join(words)))
            at = k * 12 % 120
            words[at:at + 6] = prose(5000 + 100 * group + k, 6).split()
    found = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string"), options).collect()
    classes = {r.doc_id: r.class_id for r in found}
    keys = [set(k) for k in _band_keys(signatures([t for _, t in docs], options)[0], options).tolist()]
    for (x, (i, a)), (y, (j, b)) in itertools.combinations(enumerate(docs), 2):
        if classes[i] != classes[j] and keys[x] & keys[y]:
            assert similarity(a, b) < options.similarity


# Addresses and numbers below are made up; the card, account and phone numbers are published examples.
SPANS = [
    ("write a@b.c%d@e.org now", ["email:6:11", "email:11:19"]),
    ("1.2.3.4.5.6.7.8 and 300.1.1.1", ["ip:0:7", "ip:8:15"]),
    ("😀 4111 1111 1111 1111, 4111 1111 1111 1112", ["card:2:21"]),
    ("+1 (555) 010-4567.", ["phone:0:17"]),
    ("GB82 WEST 1234 5698 7654 32", ["iban:0:27"]),
    ("my ssn is 123-45-6789", ["ssn:10:21"]),
    ("part number 123-45-6789", []),
    ("1" * 60_000 + "a" * 60_000, []),
    (None, []), ("", []),
]


@pytest.mark.parametrize("text, spans", SPANS)
def test_personal_data_spans(spark, text, spans):
    row = spark.createDataFrame([(text,)], "text string").select(personal_data(spark_column()).alias("s")).first()
    assert [f"{s.kind}:{s.start}:{s.end}" for s in row.s] == spans


def spark_column():
    from pyspark.sql import functions as F

    return F.col("text")


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "to x@y.org, 10.0.0.1!", "a"), (2, None, None), (2, "plain", "b")], DOCS)
    assert sorted(map(tuple, mask_personal_data(docs).collect()), key=str) == sorted(
        [(1, "to [EMAIL], [IP]!", "a"), (2, None, None), (2, "plain", "b")], key=str)


def _luhn_holds(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four base kinds by plain regular expressions."""
    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn_holds(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return [(kind, m.start(), m.end()) for kind, pattern, holds in kinds for m in re.finditer(pattern, text) if holds(m[0])]


def test_personal_data_equals_plain_regular_expressions(spark):
    # The parts are made up for the test; the card number is a well-known test number.
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "10.0.0.256", "1.2.3.4.5", "a@b.co", "x.y+z@mail.example.org",
             "@", "+1 (415) 555-0100", "+12", "é", "😀", " ", ", ", "call ", ".", "-", "7", "\n"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "doc_id", personal_data(F.col("text")).alias("spans")).collect()
    for r in rows:
        found = [(s.kind, s.start, s.end) for s in r.spans if s.kind in ("email", "ip", "card", "phone")]
        assert found == _plain_spans(texts[r.doc_id])


def test_masking_a_text_with_very_many_matches(spark):
    text = " ".join(f"née user{i}@mail.example.org" for i in range(40_000))
    row = mask_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text == " ".join(["née [EMAIL]"] * 40_000)
