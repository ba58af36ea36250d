"""Document operators against plain Python on small built rows: nulls, blank and
long texts, ties, repeated rows, an empty table and columns with clashing names.
All texts, secrets and pages here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortkit.llm import (byte_pairs, decontamination, exact_dedup, jaccard_join, language_id, lm_difference, page_text, queries,
                           token_spans, warc)

SCHEMA = "doc_id long, text string, id string, n long, digest string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1, None) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Near and exact copies of a few texts among unrelated ones, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(1, 7)))
    bases = [[word() for _ in range(n)] for n in (12, 60, 60, 300)]
    made = []
    for base in bases:
        for _ in range(14):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 40))):
                own[rng.randrange(len(own))] = word()
            made.append(" ".join(own))
    made += [None, "", "  \n ", "one", "ONE", "two words", "Two  words", made[0].upper(), "\t".join(bases[1]), "x" * 20_000, "é ü 日本 " * 50]
    rng.shuffle(made)
    return list(enumerate(made))


def test_exact_duplicates(spark, texts, monkeypatch):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    for bits in (64, 2):  # two bits make different chunks share identifiers
        assert {tuple(r) for r in exact_dedup.exact_duplicates(docs_of(spark, texts), identifier_bits=bits).collect()} == want


@pytest.mark.parametrize("piece, points", [(1 << 18, 8000), (200, 3)])
def test_jaccard_groups(spark, texts, monkeypatch, piece, points):
    monkeypatch.setattr(jaccard_join, "PIECE_SHINGLES", piece)
    monkeypatch.setattr(jaccard_join, "POINTS_AT_ONCE", points)
    sets = {}
    for i, t in texts:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    got = {(r["id"], r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_groups(docs_of(spark, texts), width=4, percent=85).collect()}
    assert got == {(i, len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("block", [2_000_000, 7])
def test_benchmark_hits(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    passage = " ".join(f"w{k}" for k in range(20))
    bench = spark.createDataFrame([(1, passage), (2, "short ITEM"), (3, None), (4, "..."), (None, "w3"), (2, "short ITEM")], "item_id long, text string")
    docs = docs_of(spark, [(1, "x " + passage.upper().replace(" ", ", ") + " y"), (2, "a short, item b é"), (3, None), (4, "w1 w2"), (5, " ".join(passage.split()[:12]))])
    hits = decontamination.contamination(decontamination.benchmark_hits(docs, bench))
    got = {r["id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in hits.collect()}
    assert got == {1: (22, 20, ["1"], True), 2: (5, 2, ["2"], True), 3: (0, 0, [], False), 4: (2, 0, [], False), 5: (12, 1, [], True)}
    assert {r["id"]: r["text"] for r in decontamination.without_hits(hits).collect()}[2] == "a  b é"


def test_byte_pairs_equal_the_library(spark, texts):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = texts + [(900, "it's <|endoftext|> ½ 　 x ²  \n\n 12ab_ \x1c!"), (901, "ab" * 3000), (902, "don't  STOP 😀👍🏽 ՘֋"), (903, "word " * 5)]
    library = Tokenizer.from_file(file)
    want = {i: np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for i, t in own}
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs_of(spark, own), file, lexicon_size=50), file).collect()
    assert {r["id"]: bytes(r["tokens"]) for r in rows} == want
    assert {r["id"]: r["text"] for r in rows} == {i: t or "" for i, t in own}


def test_frequent_words_are_counted_without_python_workers(spark, monkeypatch):
    docs = docs_of(spark, [(1, "one  two\tone é"), (2, None), (3, " one\ntwo "), (4, ""), (5, "three two one")])
    monkeypatch.setattr(type(docs), "mapInArrow", None)  # a worker would hold the words of a whole batch of texts
    assert set(byte_pairs.frequent_words(docs, size=2)) == {"one", "two"}
    assert set(byte_pairs.frequent_words(docs, size=9)) == {"one", "two", "three", "é"}


def test_transducer_shares_endings_and_finds_all_words():
    entries = {w.encode(): [k, k + 1][:1 + k % 2] for k, w in enumerate(["", "a", "walking", "talking", "talk", "walk", "é"])}
    lexicon = byte_pairs.Transducer(byte_pairs.Transducer.compile(entries))
    found = lexicon.look_up([*entries, b"wal", b"talkings", b"b"])
    assert found[1:7] == [np.array(v, np.int32).tobytes() for v in list(entries.values())[1:]] and found[7:] == [None] * 3
    assert len(lexicon.finals) < sum(map(len, entries)) - 5


def test_languages(spark):
    one, two = "the cat and the dog sat there with them ", "der hund und die katze sitzen dort mit ihnen "
    labelled = spark.createDataFrame([(k, (one, two)[k % 2] * 5, ("en", "de")[k % 2]) for k in range(6)] + [(9, None, "fr"), (10, "abc", None)],
                                     "doc_id long, text string, lang string")
    docs = docs_of(spark, [(1, "The dog and the cat"), (2, "Die Katze und der Hund"), (3, None), (4, "123 !?"), (5, "")])
    rows = {r["id"]: r for r in language_id.identify_languages(docs, labelled).collect()}
    assert [rows[k]["lang"] for k in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert {r["lang"] for r in language_id.identify_languages(docs, labelled.limit(0)).collect()} == {"und"}


def test_warc_round_trip(spark, tmp_path):
    bodies = {1: "<p>é</p>", 2: None, 3: "", 4: "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 900, 5: "<p>é</p>", 6: "\r\n\r\n"}
    pages = spark.createDataFrame([(k, None if k == 6 else f"http://a.example/{k}", b) for k, b in bodies.items()], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_warc(pages, path, "2024-01-01T00:00:00Z", segment_bytes=1000)
    rows = {int(r["record_id"][10:-1]): r for r in warc.read_warc(spark, path).collect()}
    assert {k: r["type"] for k, r in rows.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response", 6: "response"}
    assert {k: bytes(r["payload"]).decode() for k, r in rows.items() if r["type"] == "response"} == {k: bodies[k] or "" for k in (3, 4, 5, 6)}
    assert rows[1]["refers_to"] == "<urn:page:5>" and rows[6]["uri"] is None


def test_archived_pages_with_repeated_and_null_ids(spark, tmp_path):
    long = "<p>long</p>" * 9000  # several segments
    rows = [(1, long), (2, long), (2, long), (2, "other"), (None, long), (None, None), (4, ""), (5, "other")]
    spark.createDataFrame([(i, "http://a.example/", h) for i, h in rows], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    largest = {}
    for i, h in rows:
        largest[h or ""] = max(largest.get(h or "", -1), -1 if i is None else i)
    want = Counter((i, len(h or ""), digest(h), *(("response", None) if largest[h or ""] == i else ("revisit", largest[h or ""]))) for i, h in rows)
    assert Counter(tuple(r) for r in queries.archived_pages(spark, str(tmp_path)).collect()) == want
    assert queries.archived_pages(spark, str(tmp_path)).filter("page_id > 9").collect() == []


def test_decoding_in_the_same_step(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = byte_pairs.encode_texts(docs_of(spark, texts), file, decoded=True).collect()
    assert {r["id"]: r["text"] for r in rows} == {i: t or "" for i, t in texts}


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a><li><a>News</a></ul></nav><article><h1>A &amp; B</h1>"
            "<p>First <b>bo</b>ld  line.<p>Second line.</article><div class='comments'><p>I like it.</p></div><footer>(c) us</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<script>x</script>")], "page_id long, url string, html string")
    assert {r["id"]: r["text"] for r in page_text.main_text(pages).collect()} == {1: "A & B First bold line. Second line.", 2: "", 3: "", 4: ""}


def test_page_text_without_telling_names_or_tags(spark):
    story = "The river rose for three days. Nobody in the village had seen it so high, and the old bridge began to shake. On Friday it fell."
    more = "Engineers came from the city to look at what was left. They found two pillars standing. Work on a new bridge starts in spring."
    menu = "<ul>" + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("Home", "News", "Sport", "Weather", "Contact")) + "</ul>"
    article = f"<h1>The old bridge</h1><p>{story}</p><p>{more}</p>"
    pages = {
        1: f"<html><head><title>T</title></head><body><div class='x17'>{menu}</div><div class='k9'>{article}</div><footer>Imprint</footer></body></html>",
        2: f"<html><head><title>T</title><meta charset='utf-8'><nav>{menu}</nav><article>{article}</article><footer>Imprint</footer></html>",
        3: f"<title>T</title><body><div class='cookie-notice'>We use cookies.</div><div class='q'>{article}</div><aside><p>Read this too.</p></aside>"
           "<section class='comments'><p>What a story! I was there.</p></section>",
        4: f"<head><title>T</title><div class='zz'>{article}</div><div class='b8'>{menu}</div>"}
    found = page_text.main_text(spark.createDataFrame([(k, "u", h) for k, h in pages.items()], "page_id long, url string, html string")).collect()
    assert {r["id"]: r["text"] for r in found} == dict.fromkeys(pages, f"The old bridge {story} {more}")


def test_cross_entropy_difference(spark):
    docs = docs_of(spark, [(k, ("a good a clean a word " if k < 5 else "a bad a spam a noise ") * 300) for k in range(10)] + [(10, None), (11, " ")])
    target = spark.createDataFrame([(0,), (1,), (1,), (None,)], "doc_id long")
    rows = {r["id"]: r for r in lm_difference.cross_entropy_difference(docs, target).collect()}
    assert max(rows[k]["difference"] for k in range(5)) < 0 < min(rows[k]["difference"] for k in range(5, 10))
    assert rows[10]["difference"] is None and rows[11]["n_words"] == 0


@pytest.mark.parametrize("numbered, paired", [(60_000, 1000), (12, 3), (0, 0)])
def test_cross_entropy_difference_counts_every_word_pair(spark, texts, numbered, paired):
    chosen = {i for i, _ in texts if i % 3 == 0}
    words = {i: [w for w in re.split(r"[ \t-\r]+", t or "") if w] for i, t in texts}
    distinct, losses = len(set().union(*words.values())), []
    for ids in (chosen, set(words)):
        singles, firsts, pairs = Counter(), Counter(), Counter()
        for i in ids:
            singles.update(words[i])
            firsts.update(([None] + words[i])[:len(words[i])])
            pairs.update(zip([None] + words[i], words[i]))
        share = lambda w: 20 * (singles[w] + 1) / (singles.total() + distinct)
        losses.append({i: np.mean([np.log2((firsts[v] + 20) / (pairs[v, w] + share(w))) for v, w in zip([None] + own, own)]) for i, own in words.items() if own})
    target = spark.createDataFrame([(i,) for i in chosen], "doc_id long")
    rows = lm_difference.cross_entropy_difference(docs_of(spark, texts), target, numbered_words=numbered, paired_words=paired).collect()
    assert {r["id"]: r["n_words"] for r in rows} == {i: len(own) for i, own in words.items()} and len(rows) == len(texts)
    for r in rows:
        assert [r["target_loss"], r["background_loss"]] == ([pytest.approx(l[r["id"]], abs=1e-6) for l in losses] if r["n_words"] else [None, None])


def test_groups_are_whole_wherever_batches_cut_them():
    batches = [pa.RecordBatch.from_pydict({"group": pa.array(g, pa.int64()), "n": pa.array(n, pa.int64())})
               for g, n in (([], []), ([1, 1, 2], [0, 1, 2]), ([2], [3]), ([2, 4], [4, 5]), ([7], [6]))]
    assert [t["n"].to_pylist() for t in lm_difference.whole_groups(iter(batches))] == [[0, 1], [2, 3, 4], [5], [6]]


def test_tokens_per_section():
    # Tokens end at 3, 5 and 9; the second one lies half in each section and goes to the earlier.
    assert token_spans.tokens_per_section(np.array([3, 5, 9]), np.array([0, 4, 9])).tolist() == [2, 1, 0]


def test_point_search_keeps_every_link_between_sets_of_unequal_size():
    rng = np.random.default_rng(5)
    sets = []
    for size in (1, 9, 60, 63, 70, 500, 520, 9_000, 40_000):
        base = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        for part in (1.0, 0.95, 0.82, 0.78, 0.5):
            sets.append(base[:max(1, round(part * len(base)))])
    found = jaccard_join.link_sets(sets, 80)
    expected = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared):
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = [new if x == old else x for x in expected]
    assert found == expected
