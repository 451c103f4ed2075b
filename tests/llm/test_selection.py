"""Address filter, importance resampling and hard negatives against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import zlib

import pytest

from qastar.llm.hard_negatives import NegativeOptions, hard_negatives
from qastar.llm.resampling import ResamplingOptions, resampling_scores, run_codes
from qastar.llm.url_filter import PAGE_RULES, BloomOptions, UrlRule, url_verdicts
from qastar.llm.words import hash_words

URLS = [
    "https://www.Spam.example.net/buy/", "http://spam.example.net/buy?utm_source=feed#top", "http://spam.example.net/buy?b=2&a=1",
    "http://spam.example.net/BUY", "https://a.example.org/es/1", "https://example.org/en/17?x", "https://example.org/en/2",
    "https://badexample.org/en/1", "https://shop.example.com/fr/1", "https://shop.example.com/de/1", "https://shop.example.com/en/1",
    "https://org", "http://www.org/", "no address", "", None, "://", "x\n://Ä.ORG/a\nb#c", "http://a.net/?u=http://b.org/",
]
PAGES = "page_id long, url string, host string, verdict int"


def plain_verdict(url: str | None, listed: set[str]) -> tuple:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = [r for r in PAGE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.name))
        return host, path, rule.name, rule.verdict
    return host, path, None, "block" if url in listed else "allow"


def test_rules_and_lists_judge_addresses(spark):
    pages = spark.createDataFrame([(i, u, "x", None) for i, u in enumerate(URLS)] + [(0, URLS[0], "x", 1), (None, URLS[0], None, 1)], PAGES)
    listed = spark.createDataFrame([("http://spam.example.net/buy", 1), (None, 2), ("nothing", 3)], "url string, page_id int")
    rows = url_verdicts(pages, listed, PAGE_RULES).collect()
    assert len(rows) == len(URLS) + 2
    for r in rows:
        url = URLS[r.page_id or 0]
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(url, set(URLS[:2])), url
        assert r.is_listed == (url in URLS[:2])
    assert url_verdicts(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in url_verdicts(pages, listed.limit(0)).collect()} == {"allow"}


def test_every_listed_address_is_found_whatever_the_size_of_the_filter(spark):
    rows = [(i, f"https://site{i % 50}.example.net/page/{i}") for i in range(4000)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    listed = pages.where("page_id % 3 = 0")
    for options in (BloomOptions(), BloomOptions(max_blocks=1)):
        found = url_verdicts(pages, listed, [UrlRule("allow", "site1.example.net")], options)
        assert {r.page_id for r in found.where("is_listed").collect()} == set(range(0, 4000, 3))
        assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {i for i in range(0, 4000, 3) if i % 50 != 1}


def plain_runs(text: str | None) -> tuple[int, list[int]]:
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_hashing_many_words_takes_little_memory():
    text = " ".join(f"word{i % 50_000}" for i in range(300_000))
    tracemalloc.start()
    hashes = hash_words([text]).hashes
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(hashes.tolist())) == 50_000 and (hashes[:50_000] == hashes[-50_000:]).all()
    assert peak < 16 * len(text)


def test_runs_of_words_match_a_plain_count():
    for text in ["", " ", "one", "One  two", "a-b_c É É\x85é\n\n1.5 Ünï x", "a " * 300, None, "😀, 中文 。", "x" * 100_000]:
        assert sorted(run_codes(text and text.encode())) == sorted(plain_runs(text)[1])


def test_resampling_matches_a_plain_version(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["red", "Blue", "green", "été", "x1"], k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", texts[0], texts[0], "word " * 20_000]
    target = ["red red blue", None, "green x1 x1 red", ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "red " * 30, "x")], "doc_id long, text string, weight string")
    aim = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    found = resampling_scores(docs, aim, ResamplingOptions(percent=10)).collect()

    s, t = [0] * 10_000, [0] * 10_000
    for text in [*texts, "red " * 30]:
        for code in plain_runs(text)[1]:
            s[code % 10_000] += 1
    for text in target:
        for code in plain_runs(text)[1]:
            t[code % 10_000] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    scores = {}
    for i, text in enumerate(texts):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[c % 10_000] for c in plain_runs(text)[1])
        scores[i] = (weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    eligible = sorted((-scores[i][1], i) for i, text in enumerate(texts) if plain_runs(text)[0] >= 20)
    ranks = {i: n + 1 for n, (_, i) in enumerate(eligible[: len(eligible) // 10])}
    assert len(found) == len(texts) + 1
    for r in found:
        if r.doc_id is None:
            assert r.score is None and r.rank is None
            continue
        assert (r.weight, r.score, r.rank) == (*scores[r.doc_id], ranks.get(r.doc_id))
        assert (r.n_words, r.n_features) == (plain_runs(texts[r.doc_id])[0], len(plain_runs(texts[r.doc_id])[1]))
    assert resampling_scores(docs.limit(0), aim.limit(0)).count() == 0


def plain_negatives(rows: dict, anchors: list[int], options: NegativeOptions) -> set:
    vectors = {i: (label, [math.floor(options.scale * x) for x in v]) for i, (label, v) in rows.items()}
    out = set()
    for a in anchors:
        own, v = vectors[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label) for i, (label, w) in vectors.items() if i != a)
        for p, positive, _ in [x for x in scored if x[2] == own][: options.positives]:
            fits = [(n, i) for n, i, label in scored if label != own and options.least_percent * -p <= 100 * -n <= 100 * -p]
            out |= {(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(fits[: options.negatives])}
    return out


@pytest.mark.parametrize("options", [NegativeOptions(), NegativeOptions(anchor_rows=7, candidate_rows=40, positives=3)])
def test_hard_negatives_match_a_plain_search(spark, options):
    rng = random.Random(9)
    rows = {i: (rng.randint(0, 3), [rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(4)]) for i in range(240)}
    rows[7] = rows[8] = rows[9] = (1, [1.0, 1.0, 1.0, 1.0])
    rows[10] = (2, [0.0] * 4)
    odd = [(500, None, [1.0] * 4), (501, 1, None), (502, 1, [None, 1.0, 1.0, 1.0]), (503, 1, [float("nan")] * 4), (None, 1, [1.0] * 4),
           (504, 1, [float("inf")] * 4), (505, 1, [9.0]), (506, 1, [])]
    table = spark.createDataFrame([(i, *r, "x") for i, r in rows.items()] + [(*r, "x") for r in odd] + [(7, *rows[7], "y")],
                                  "vec_id long, label int, embedding array<double>, id string")
    anchors = [i for i in rows if i % 10 == 0] + [7]
    asked = table.where("vec_id % 10 = 0 or vec_id in (7, 502)")
    found = hard_negatives(table, asked, options).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, anchors, options) and len(found) == len(set(found))
    assert hard_negatives(table.limit(0), asked, options).count() == 0
    assert hard_negatives(table, asked.limit(0), options).count() == 0
