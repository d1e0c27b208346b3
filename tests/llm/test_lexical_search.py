"""Ranked search against scoring every document by the formula."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ownerlens.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, row long, query string, length string"
ITEMS = "item_id long, text string, id string"


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_force(docs, items, best=10):
    """Item -> [(document, score)], best first."""
    held = [(i, c) for i, text in docs if (c := terms(text))]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + (90 * sum(c.values()) * count) // total
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[t] + 1)))
                score += w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        if scores:
            out[item] = [(None if absent else i, -s) for s, absent, i in sorted(scores)[:best]]
    return out


def ranked(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.item_id, r.rank)):
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return out


def odd_documents():
    """Invented texts: words of very different frequency, ties, blanks, nulls, one very long text."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(200)] + ["Été", "naïve", "Ünder", "x_y", "ID7", "日本"]
    texts = [" ".join(words[int(206 * draw.random() ** 3)] for _ in range(draw.randint(1, 60))) for _ in range(150)]
    docs = [(i, t) for i, t in enumerate(texts)]
    docs += [(200, texts[0]), (201, texts[0].upper()), (None, texts[0]), (202, None), (203, ""), (204, " .,-\n")]
    docs += [(205, " ".join(draw.choices(words, k=30000))), (206, "w199 " * 400)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(8)]
    return docs, [*items, (20, None), (21, "?!"), (22, "nowhere"), (23, "W199 w199, nowhere"), (24, texts[0])]


@pytest.mark.parametrize("limits", [{}, {"FIRST": 10, "QUERIES": 3, "DOCUMENTS": 7, "VOCABULARY_ROW": 16}])
def test_search_equals_scoring_every_document(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs, items = odd_documents()
    df = spark.createDataFrame([(*d, 1, "q", None) for d in docs], SCHEMA).repartition(4)
    asked = spark.createDataFrame([(*i, "x") for i in items], ITEMS)
    assert ranked(lexical_search.search(df, asked)) == brute_force(docs, items)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "one two", 1, "q", None)], SCHEMA)
    items = spark.createDataFrame([(1, "one", "x")], ITEMS)
    for left, right in ((docs.where("false"), items), (docs, items.where("false")), (docs.where("false"), items.where("false"))):
        found = lexical_search.search(left, right)
        assert found.collect() == [] and found.columns == ["item_id", "rank", "doc_id", "score"]


def test_benchmark_items_find_their_documents(spark, sf_small):
    docs, items = (pq.read_table(os.path.join(sf_small, f"{t}.parquet")).to_pylist() for t in ("documents", "benchmark"))
    expected = brute_force([(r["doc_id"], r["text"]) for r in docs], [(r["item_id"], r["text"]) for r in items])
    assert ranked(lexical_search.benchmark_matches(spark, sf_small)) == expected
