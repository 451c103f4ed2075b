"""Search, scoring, packing, archives, extraction and segmentation on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from qastar.llm.main_text import StyleTreeOptions, extract_main_text, main_text
from qastar.llm.nearest import NearestOptions, chi_square_quantile, nearest_neighbours
from qastar.llm.packing import WordEncoder, pack, piece_lengths
from qastar.llm.segmentation import Lattice, decode, decoded, pieces, sample_segmentations, segment
from qastar.llm.suffix_tree import score_texts
from qastar.llm.web_archive import make_seekable, read_archives, write_archives
from qastar.session import fresh_work_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t "), (None, "no key"), (4, "twice"), (4, "twice"), (5, "long words " * 20_000),
             (6, "é 😀 <|endoftext|> \x85　x")]


def test_neighbours_match_brute_force_with_repeated_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    x[1000:2000] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [1.0] * 15 + [None]), (9004, [float("nan")] * 16), (None, [1.0] * 16),
           (9005, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    options = NearestOptions(k=10, leaf_rows=256, leaf_queries=16, sample=500)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), options).collect()
    answers: dict[int, list[int]] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        assert math.isclose(r.score, float(x[r.query_id] @ x[r.vec_id]), rel_tol=1e-9)
        answers.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, ids in answers.items():
        score = x @ x[query]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(score, 9))) if i != query][:10]
        assert len(ids) == 10 and query not in ids
        hits += len(set(ids) & set(best))
    assert len(answers) == 60 and hits >= 0.9 * 600
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
    assert nearest_neighbours(vectors.where("vec_id < 3"), vectors.where("vec_id = 1")).count() == 2


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 0.001


def test_scores_use_training_counts_and_find_gibberish_unlikely(spark):
    rows = [(i, "The cat sat on the mat and the dog ran home") for i in range(1000, 1040)] + [(100, "the cat ran home"), (101, "xqz vvkw")]
    rows += [(102, "home ran cat the"), (103, "cat \x03 \x03\x03"), (104, "\x03 cat\x03 \x03")]
    docs = spark.createDataFrame([*rows, *ODD_TEXTS], "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id").between(100, 103)).collect()
    assert len(found) == len(rows) + len(ODD_TEXTS)
    white = " \t\n\x0b\x0c\r"
    def words(text):
        return "".join(" " if c in white else c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    counts = Counter(w for i, t in [*rows, *ODD_TEXTS] if i not in (100, 101, 102, 103) for w in [*filter(None, words(t)), None])
    total, by_id = sum(counts.values()), {r.doc_id: r for r in found}
    for i, text in [*rows, *ODD_TEXTS]:
        own = [*filter(None, words(text)), None]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (by_id[i].n_tokens, by_id[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(by_id[i].base_score, expected, rel_tol=1e-9)
    assert by_id[100].held_out and (by_id[100].n_tokens, by_id[100].n_known, by_id[100].train_tokens) == (5, 5, total)
    assert by_id[101].n_known == 1 and by_id[101].score / 3 < by_id[100].score / 5 < 0
    # Words in a familiar order are likelier than their frequencies alone say; of the same words reversed that isn't so.
    assert by_id[100].score > by_id[100].base_score + 1
    assert by_id[102].base_score == by_id[100].base_score and by_id[102].score < by_id[100].score - 1
    assert by_id[1].n_tokens == by_id[2].n_tokens == by_id[3].n_tokens == 1
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, "x") for i, t in ODD_TEXTS if i != 4], "doc_id long, text string, ids string")
    pieces_of: dict[int | None, list] = {}
    found = pack(docs, path).collect()
    for r in found:
        assert r.length == len(r.ids) == r.sequence_length and r.length & (r.length - 1) == 0 and r.length <= 4096
        pieces_of.setdefault(r.doc_id, []).append(r)
    assert len({r.sequence_id for r in found}) == len(found)
    tokenizer = Tokenizer.from_file(path)
    for i, text, _ in docs.collect():
        own = sorted(pieces_of[i], key=lambda r: r.start)
        assert [t for r in own for t in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    assert piece_lengths(4096 * 2 + 5) == [4096, 4096, 4, 1]
    assert pack(docs.limit(0), path).count() == 0


def test_encoder_keeps_the_words_used_most():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["one two two three\nthree three four", None, "", "<|endoftext|> four three two", "İ. Four, it's. e.g., <|endoftext|>a. 3. é, ., x.,"]
    first = [ids.tolist() for ids in encoder.encode(texts)]
    assert first == [[*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    encoder.rest(kept_words=2)
    assert set(encoder.places) == {"three", "two"}
    assert [ids.tolist() for ids in encoder.encode(texts)] == first and encoder.encode([]) == []


def test_archives_round_trip(spark):
    page = "<p>" + "same page é " * 20
    rows = [(5, "http://a/\n x", page), (3, None, page), (9, "u", page), (1, "u", "short"), (2, "u", "short"), (4, "u", None),
            (None, "u", page), (6, "u", "ends\r\n\r\nWARC/1.1\r\n\r\n" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_work_path(spark, "archive-test")
    write_archives(pages, f"{folder}/a")
    assert sum(r.records for r in make_seekable(spark, f"{folder}/a", f"{folder}/b").collect()) == len(rows)
    found = {r.page_id: r for r in read_archives(spark, f"{folder}/b").collect()}
    first = {i: 3 for i in (5, 9)}
    for i, _, html in rows:
        payload, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first[i]) if i in first else ("response", None))
        assert r.payload == (None if i in first else payload)
    # Every record is a gzip member of its own.
    import pyarrow.fs as fs
    files, root = fs.FileSystem.from_uri(f"file://{folder.removeprefix('file://')}/b")
    for info in files.get_file_info(fs.FileSelector(root)):
        if info.path.endswith(".gz"):
            data, n = files.open_input_file(info.path).read(), 0
            while data:
                member = zlib.decompressobj(31)
                assert member.decompress(data).startswith(b"WARC/1.1")
                data, n = member.unused_data, n + 1
            assert n > 0


def test_main_text_of_broken_pages():
    page = ('<body class="has-sidebar"><div class=menu>Menu</div><div class="post"><h1>A &amp; B</h1>text <i>it</i>alic<p>two\n words'
            '<ul><li>x<li>y</ul></div><script>"</p>"</script><section id="comments"><p>first!</section><aside>s</aside><p cla')
    assert main_text(page) == "A & B text italic two words x y"
    assert main_text(None) == main_text("") == main_text("<script>x") == ""
    assert main_text("a < b") == "a < b"


def test_branches_that_a_site_repeats_are_removed(spark):
    rows = [(i, f"http://h.example/{i}", f"<div class=slogan>Our slogan</div><div class=story>Story {i * 7919}</div>") for i in range(20)]
    rows += [(50, "http://other.example/", "<div class=slogan>Our slogan</div>"), (51, None, None), (51, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extract_main_text(pages, StyleTreeOptions(min_pages=10)).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == {
        **{i: f"Story {i * 7919}" for i in range(20)}, 50: "Our slogan", 51: ""}


def test_copies_of_a_page_keep_their_article(spark):
    def page(menu: int, story: int) -> str:
        return f"<nav>{menu}</nav><div class=slogan>Our slogan</div><div class=story>Story {story * 7919}</div>"

    copied = [(i, f"http://copies.example/{i}", page(i % 40, 1)) for i in range(300)]
    mixed = [(1000 + i, f"http://mixed.example/{i}", page(i, max(0, i - 285))) for i in range(300)]
    pages = spark.createDataFrame(copied + mixed, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {**{i: "Our slogan Story 7919" for i in range(300)},
                     **{1000 + i: f"Story {max(0, i - 285) * 7919}" for i in range(300)}}


def test_segmentations_are_distinct_and_decode_to_the_text(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    texts = dict(ODD_TEXTS)
    seen: dict[int | None, list] = {}
    for r in segment(docs, path, k=3).collect():
        assert decode(r.ids, path) == (texts[r.doc_id] or "")
        seen.setdefault((r.doc_id, r.sample), []).append(tuple(r.ids))
    assert len(set(seen[4, 1])) == 1 and len(seen[4, 1]) == 2
    assert seen[5, 1] != seen[5, 2]
    assert segment(docs.limit(0), path).count() == 0
    again = segment(docs.where("doc_id is not null"), path).select("doc_id", decoded(F.col("ids"), path).alias("text"))
    assert all(r.text == (texts[r.doc_id] or "") for r in again.collect())
    assert spark.sql("select cast(null as array<int>) ids").select(decoded(F.col("ids"), path)).first()[0] is None


def _splits(word: str, weights: dict[str, float]) -> list[tuple[tuple[str, ...], float]]:
    """Every way to cut ``word`` into known pieces, with its weight."""
    if not word:
        return [((), 1.0)]
    return [((word[:n], *rest), weights[word[:n]] * w) for n in range(1, len(word) + 1) if word[:n] in weights
            for rest, w in _splits(word[n:], weights)]


def test_segmentation_chances_match_full_enumeration():
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model, known = sentencepiece.SentencePieceProcessor(model_file=path), pieces(path)
    weights = {model.id_to_piece(int(i)): math.exp(w) for _, ids, logs in known.tables.values() for i, w in zip(ids, logs)}
    ways = _splits("▁seen", weights)
    total = sum(w for _, w in ways)
    chances = {tuple(model.piece_to_id(p) for p in own): w / total for own, w in ways}
    n, seconds, inclusion = 4000, Counter(), Counter()
    for own in sample_segmentations(["seen"] * n, list(range(n)), known, 2):
        for s in own:
            assert math.isclose(math.exp(s.log_p), chances[tuple(s.ids)], rel_tol=1e-6)
            inclusion[tuple(s.ids)] += 1 / s.inclusion
        seconds[tuple(own[1].ids)] += 1
    for ids, p in chances.items():
        # Without replacement, the second sample follows the chances of all but the first.
        second = sum(q * p / (1 - q) for other, q in chances.items() if other != ids)
        assert abs(seconds[ids] / n - second) < 5 * math.sqrt(second / n) + 0.002
    # A sample weighed by its inclusion score stands for one segmentation per text.
    top = max(chances, key=chances.get)
    assert abs(inclusion[top] / n - 1) < 0.1


def test_segmentations_do_not_depend_on_earlier_texts():
    known = pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    lattice = Lattice(known)
    sample_segmentations(["some other words", "again"], [8, 9], known, 2, lattice)
    for a, b in zip(sample_segmentations(["again other things"], [1], known, 2, lattice)[0],
                    sample_segmentations(["again other things"], [1], known)[0]):
        assert a.ids.tolist() == b.ids.tolist() and math.isclose(a.value, b.value)


def test_segmentation_sampling_frequencies():
    known = pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    firsts, chance = Counter(), {}
    samples = sample_segmentations(["thing"] * 4000, list(range(4000)), known, 2)
    for own in samples:
        firsts[tuple(own[0].ids)] += 1
        for s in own:
            chance[tuple(s.ids)] = math.exp(s.log_p)
    for ids, p in chance.items():
        assert abs(firsts[ids] / 4000 - p) < 5 * math.sqrt(p / 4000) + 0.002
