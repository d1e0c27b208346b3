"""Removal of repeated passages against a brute-force version over small, partly odd rows."""

from __future__ import annotations

import random

import pytest

from ownerlens.llm import repeated_passages
from ownerlens.llm.repeated_passages import LAST_ID, WINDOW, remove_repeats

SCHEMA = "doc_id long, text string, piece string, anchor long"


def invented_rows():
    """Made-up texts that share passages, repeat themselves, or lack a text or an id."""
    rng = random.Random(7)
    words = ["house", "garden", "Tür", "été", "sea", "a", "of", "painter", "x" * 30, "\n", "\u0001"]
    prose = [" ".join(rng.choices(words, k=60)) for _ in range(6)]
    rows = []
    for i in range(40):
        parts = [" ".join(rng.choices(words, k=8)), rng.choice(prose)[rng.randrange(90) :], rng.choice(prose)[: rng.randrange(200)]]
        rows.append((i * 3, "".join(parts)))
    rows += [(200, None), (201, ""), (202, "z" * 49), (203, "z" * 50), (204, "z" * 400), (205, "ab" * 300 + "z" * 60)]
    rows += [(206, prose[0]), (206, prose[0]), (207, prose[1] * 30), (None, prose[0] + "fresh"), (None, "fresh" + prose[0])]
    return rows


def brute_force(rows):
    texts = [(LAST_ID if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - WINDOW + 1):
            string = text[at : at + WINDOW]
            first[string] = min(first.get(string, i), i)
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - WINDOW + 1):
            if first[text[at : at + WINDOW]] < i:
                gone[at : at + WINDOW] = [True] * WINDOW
        starts = [k for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1])]
        ends = [k + 1 for k, g in enumerate(gone) if g and (k + 1 == len(gone) or not gone[k + 1])]
        out.append((i, len(text), list(zip(starts, ends)), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("crowd", [4096, 1])
def test_removed_spans_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA).repartition(3)
    found = [
        (LAST_ID if r.doc_id is None else r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
        for r in remove_repeats(docs).collect()
    ]
    assert sorted(found) == brute_force(rows)
    assert any(r[2] for r in found)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
