"""The main text of web pages, by what the pages of a site have in common.

The pages of a host are merged into one style tree (Yi, Liu and Li, 2003):
its nodes are the paths of block elements with their classes. Each node's
importance is the entropy, over the distinct pages that have it, of its content
and of its layout; copies of a page count once. What says the same on every page (a slogan, a legal notice, a
list of sections) has an importance near zero, and such branches are removed
from each page. Branches that declare their purpose, such as ``nav``,
``footer`` or a class ``comments``, never count as main text.

Only hashes and counts leave the pages; no page is moved to another task
unless the list of removed branches outgrows a broadcast.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.llm.inputs import read_table, text_session
from qastar.llm.tables import is_short, stored

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(>|\Z)", re.S)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements whose content is no page text.
_RAW = {"script", "style", "textarea", "title", "template", "iframe", "noscript", "svg", "select"}
# Elements that start a block of text of their own.
_BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# A start tag of the first kind ends an open element of the second kind.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}}
_PARAGRAPH = {"p"}
_SIDE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
_SIDE_NAMES = set("""ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices pager
pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor
sponsored subscribe toolbar widget""".split())
_MAIN_NAMES = set("article body content entry main post story text".split())


@dataclass(frozen=True)
class StyleTreeOptions:
    """Branches seen on ``min_pages`` distinct pages of a host or more go if their importance, from 0 to 1, is below ``min_importance``."""

    min_pages: int = 10
    min_importance: float = 0.2


@dataclass
class _Element:
    name: str
    path: str
    side: bool
    article: bool
    main: bool


@dataclass
class Block:
    """A block of text and where it stands: its style path, and whether it lies in a side part or a main element."""

    path: str
    side: bool
    article: bool
    main: bool
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _is_side(name: str, labels: set[str], in_article: bool) -> bool:
    if name in ("html", "body", "main", "article") and not labels & {"comment", "comments"}:
        return False
    if name in _SIDE_ELEMENTS and not (name == "header" and in_article):
        return True
    return bool(labels & _SIDE_NAMES) and not labels & _MAIN_NAMES


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order. Unclosed elements, stray end tags and cut-off pages are read as browsers do."""
    stack = [_Element("", "", False, False, False)]
    found = [Block("", False, False, False)]
    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() < at:
            continue
        found[-1].parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            found[-1].parts.append(" ")
        if name not in _BLOCKS:
            continue
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
        else:
            closes = _CLOSES.get(name, _PARAGRAPH)
            while len(stack) > 1 and stack[-1].name in closes:
                stack.pop()
            top = stack[-1]
            named = " ".join(next(filter(None, m.groups()), "") for m in _NAMED.finditer(tag[3] or "")).lower()
            labels = set(re.split(r"[^a-z]+", named)) - {""}
            style = ".".join([name, *sorted(labels)])
            if name != "hr":
                stack.append(_Element(
                    name, f"{top.path}/{style}", top.side or _is_side(name, labels, top.article),
                    top.article or name == "article", top.main or name == "main" or "main" in labels))
        top = stack[-1]
        found.append(Block(top.path, top.side, top.article, top.main))
    rest = page[at:]
    found[-1].parts.append(rest[: rest.rfind("<")] if re.search(r"<[A-Za-z/!][^>]*\Z", rest) else rest)
    return [b for b in found if any(p and not p.isspace() for p in b.parts)]


def _code(*parts: object) -> int:
    """A 64-bit hash that is the same in every process."""
    import xxhash

    return xxhash.xxh64_intdigest("\x00".join(map(str, parts))) - (1 << 63)


def main_text(page: str | None, removed: set[int] = frozenset()) -> str:
    """The page's main text without the branches in ``removed``, blocks joined by a space."""
    found = [b for b in blocks(page or "") if not b.side]
    for within in ("article", "main"):
        if any(getattr(b, within) and b.text for b in found):
            found = [b for b in found if getattr(b, within)]
            break
    return " ".join(filter(None, (b.text for b in found if _code(b.path) not in removed)))


def _hosted(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", "html", F.xxhash64(host).alias("host"))


def unimportant_branches(pages: DataFrame, options: StyleTreeOptions = StyleTreeOptions()) -> DataFrame:
    """(host, path): hashes of the style tree's branches that hold nearly the same on all pages of a host.

    Pages of a host that agree in every branch outside side parts are copies and count as one page. Otherwise an
    article with many copies would itself look like what the site repeats.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                texts: dict[str, list[str]] = {}
                for b in blocks(page or ""):
                    if not b.side:
                        texts.setdefault(b.path, []).append(b.text)
                branches = sorted((_code(path), _code(*own), len(own)) for path, own in texts.items())
                whole = _code(*branches)
                rows += [(host, whole, *branch) for branch in branches]
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], names=["host", "page", "path", "content", "layout"])

    seen = _hosted(pages).mapInArrow(nodes, "host long, page long, path long, content long, layout long").distinct()

    def entropy(feature: str) -> DataFrame:
        counts = seen.groupBy("host", "path", feature).agg(F.count("*").alias("n"))
        total = F.sum("n")
        bits = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
        return counts.groupBy("host", "path").agg(
            total.alias("pages"), (bits / F.log(F.greatest(total, F.lit(2)))).alias("importance"))

    seen = stored(pages.sparkSession, seen, "style-nodes")
    return (
        entropy("content").unionByName(entropy("layout")).groupBy("host", "path")
        .agg(F.max("pages").alias("pages"), F.max("importance").alias("importance"))
        .where((F.col("pages") >= options.min_pages) & (F.col("importance") < options.min_importance))
        .select("host", "path")
    )


def extract_main_text(pages: DataFrame, options: StyleTreeOptions = StyleTreeOptions()) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``, which has page_id, url and html.

    Character references are decoded, white space in a block becomes one
    space, and blocks are joined in page order. A null, empty or wordless
    page gives an empty text. Pages without a host share one style tree.
    Repeated rows are kept.
    """
    spark = text_session(pages.sparkSession)
    removed = stored(spark, unimportant_branches(pages, options), "unimportant-branches")
    by_host = removed.groupBy(F.col("host").alias("of")).agg(F.collect_list("path").alias("removed"))
    by_host = F.broadcast(by_host) if is_short(removed, 16) else by_host

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, set(paths or ())) for page, paths in zip(
                batch.column("html").to_pylist(), batch.column("removed").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    hosted = _hosted(pages)
    return hosted.join(by_host, hosted["host"] == by_host["of"], "left").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html", "removed"
    ).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
