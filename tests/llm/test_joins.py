"""The n-gram join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from playledger.llm import ngram_join
from playledger.llm.prefix_trees import linked_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def components(sets, percent):
    """The smallest key that links of at least ``percent`` lead to, for every key."""
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def edited_copies(rng, n):
    """Made-up texts: families of copies with few to many words changed, around one passage that all may hold."""
    common = [f"common{i}" for i in range(30)]
    texts = {}
    for i in range(n):
        if i % 6 == 0:
            base = [f"t{i}w{k}" for k in range(rng.randrange(1, 90))]
        words = list(base)
        for _ in range(rng.randrange(0, 4)):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        if rng.random() < 0.4:
            words += common
        texts[i] = " ".join(words)
    return texts


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefix_tree_links_what_all_pairs_link(percent):
    rng = np.random.default_rng(percent)
    for _ in range(300):
        base = rng.integers(0, 50, rng.integers(1, 20))
        sets = {i: {*rng.choice(base, len(base)).tolist(), *rng.integers(0, 60, rng.integers(0, 3)).tolist()}
                for i in range(rng.integers(1, 12))}
        sizes = np.array([len(s) for s in sets.values()])
        values = np.array([x for s in sets.values() for x in s])
        links = linked_sets(values, np.concatenate([[0], np.cumsum(sizes)]), sizes, np.arange(len(sets)), percent)
        joined = {i: {i} for i in sets}
        for a, b in links:
            both = joined[a] | joined[b]
            joined.update({k: both for k in both})
        assert {i: min(s) for i, s in joined.items()} == components(sets, percent)


@pytest.mark.parametrize("leaf", [ngram_join.LEAF, 7])
def test_ngram_links_equal_all_pairs(spark, leaf, monkeypatch):
    monkeypatch.setattr(ngram_join, "SHARED", 2)
    texts = edited_copies(random.Random(leaf), 240)
    chain = [f"b{i}" for i in range(300)]
    texts |= {1000 + i: " ".join(chain[:i * 5] + [f"x{i}"] + chain[i * 5 + 1:]) for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {i: shingles(t) for i, t in texts.items()}
    rows = ngram_join.link_by_ngrams(docs, leaf=leaf).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(sets, 80)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}


def test_ngram_links_of_odd_rows(odd_docs, no_docs):
    sets = {r.doc_id: shingles(r.text) for r in odd_docs.collect()}
    rows = ngram_join.link_by_ngrams(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), c) for i, c in components(sets, 80).items()}
    assert ngram_join.link_by_ngrams(no_docs).count() == 0
