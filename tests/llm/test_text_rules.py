"""Quality rules, sharding, near duplicates and repeated passages against plain Python versions."""

import hashlib
import re
from collections import Counter

import numpy as np

from playledger.llm import near_duplicates, quality, sharding, substrings
from playledger.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def distinct(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def signals(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(grams)
    covered = {k for i, g in enumerate(grams) if seen[g] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(covered)


def test_quality_signals(odd_docs, no_docs):
    texts = distinct(odd_docs)
    rows = quality.judge_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        found = signals(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == found
        assert r.base_failed == (found[0] < 10 or 100 * found[4] > 20 * found[0])
        assert r.kept != r.base_failed
    assert quality.judge_documents(no_docs).count() == 0
    assert quality.drop_rejected(odd_docs).columns == odd_docs.columns


def test_hosts_that_mostly_fail_get_stricter_limits(spark):
    clean = " ".join(f"c{i}" for i in range(40))
    symbols = " ".join(f"c{i}$$" for i in range(40))
    rows = [(i, "bad" if i % 2 else "short", "bad.example") for i in range(100)]
    rows += [(100, clean, "bad.example"), (101, symbols, "bad.example"), (102, symbols, "good.example")]
    rows += [(i, clean, "good.example") for i in range(103, 300)]
    kept = {r.doc_id: r.kept for r in quality.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (kept[100], kept[101], kept[102]) == (True, False, True)


def test_growth_moves_rows_into_the_new_shard_only(spark, odd_docs, no_docs):
    ids = spark.range(20000).selectExpr("id AS doc_id", "'t' AS text")
    rows = sharding.assign_shards(ids).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {24}
    sizes = rows.groupby("shard")["slot"].agg(["count", "min", "max"])
    assert len(sizes) == 24 and sizes["count"].min() > 600
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all()
    odd = sharding.assign_shards(odd_docs).toPandas()
    assert len(odd) == odd_docs.count() and odd.loc[odd["doc_id"] == 0, "size"].tolist() == [8]
    assert sharding.assign_shards(no_docs).count() == 0


def test_weights_shape_the_shards(spark):
    rows = sharding.place(spark.range(20000), "id", [[[1.0, 3.0]], [[4.0]]], "s").groupBy("s").count().collect()
    share = {r.s: r["count"] / 20000 for r in rows}
    assert abs(share[0] - 1 / 8) < 0.02 and abs(share[1] - 3 / 8) < 0.02 and abs(share[2] - 1 / 2) < 0.02


def linked(texts, percent):
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates(spark, odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == linked(distinct(odd_docs), 85)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_crowded_nodes_lose_no_link(spark):
    base = [f"b{i}" for i in range(300)]
    texts = {i: " ".join(base[:i * 5] + [f"new{i}"] + base[i * 5 + 1:]) for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(docs, leaf=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == linked(texts, 85)


def without_repeats(texts, length):
    words, first, out = {i: WORD.findall(t) for i, t in texts.items()}, {}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k:k + length]), i)
    for i, w in words.items():
        gone = {j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(k, k + length)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_repeated_passages(odd_docs, no_docs):
    want = without_repeats(distinct(odd_docs), 50)
    for crowded in (substrings.CROWDED, 1):
        rows = substrings.digest_kept(odd_docs, substrings.repeated_spans(odd_docs, crowded=crowded)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want
    assert substrings.repeated_spans(no_docs).count() == 0
    cut = {r.doc_id: r.text for r in substrings.remove_repeats(odd_docs).collect()}
    assert cut[0] is None and cut[5] == "" and cut[4] == distinct(odd_docs)[4]
    assert cut[8].startswith("w500 ")


def test_matching_statistics_of_later_texts():
    rng, none = np.random.default_rng(4), np.iinfo(np.int64).max
    for length in [1, 2, 5, 9] * 20:
        indexed, streamed = ([bytes(rng.integers(0, letters, rng.integers(1, 40)).tolist()) for _ in range(6)]
                             for letters in (3, 4))
        docs = rng.integers(0, 50, 6)
        (a, first), (b, starts) = ((np.frombuffer(b"".join(x), np.uint8).astype(np.uint64),
                                    np.cumsum([0, *map(len, x)])) for x in (indexed, streamed))
        want = []
        for text in streamed:
            for i in range(len(text)):
                size = max(n for n in range(length + 1) if i + n <= len(text) and any(text[i:i + n] in x for x in indexed))
                holders = [int(d) for d, x in zip(docs, indexed, strict=True) if text[i:i + length] in x]
                want.append((size, min(holders) if size == length else none))
        matched, doc = FMIndex(a, first, docs, length).match(b, starts)
        assert list(zip(matched.tolist(), doc.tolist(), strict=True)) == want


def test_passages_shared_by_chains_of_documents(spark):
    """Every document shares other words with each of its neighbours, and some are copied often."""
    text = [f"v{i}" for i in range(900)]
    rows = [(i, " ".join(text[i * 13:i * 13 + 90])) for i in range(60)] + [(100 + i, " ".join(text[:70])) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in
            substrings.digest_kept(docs, substrings.repeated_spans(docs, index_words=500)).collect()}
    assert rows == without_repeats(distinct(docs), 50)
