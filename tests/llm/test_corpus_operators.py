"""Corpus operators against brute-force versions over small, partly odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ownerlens.llm import (
    exact_copies, language, mixing, packing, personal_data, quality, simhash, spot_signatures, textbytes, url_filter,
)

PROSE = (
    "The house on the hill is old and the garden of the house was left to the birds. "
    "It is said that a painter lived in the tower with the view on the sea for ten years. "
)
SCHEMA = "doc_id long, text string, lang string, source string, digest string, word string"

# Invented rows: copies, near copies, nulls, blanks, a very long word and columns whose names operators use too.
ROWS = [
    (1, PROSE, "en", "a", "x", "y"),
    (2, PROSE.replace(" ", " \n"), "en", "a", None, None),
    (3, PROSE * 40, "en", "b", None, None),
    (4, PROSE * 40 + "End.", "en", "b", None, None),
    (5, None, None, None, None, None),
    (6, "", "en", "c", None, None),
    (7, " \t\n", "fr", None, None, None),
    (8, "z" * 3000 + " Ä é", "de", "c", None, None),
    (10, "Mail ann@example.org or 192.0.2.7, then call +1 (555) 010-4477.", "en", "a", None, None),
    (12, "one", "xx", "a", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies_match_brute_force(docs, none):
    found = by_id(exact_copies.exact_copies(docs))
    plain = {r[0]: re.sub(r"[ \t-\r]+", " ", r[1] or "") for r in ROWS}
    for i, text in plain.items():
        same = [j for j in plain if plain[j] == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[i]) == (i, min(same), len(same), i == min(same), digest)
    assert exact_copies.exact_copies(none).count() == 0


def test_of_rows_with_one_id_one_copy_stays(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None)]
    found = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (3, False), (3, False), (3, True)]


def brute_simhash(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(docs, none):
    found = by_id(simhash.near_copies(docs))
    prints = {r[0]: brute_simhash(r[1]) for r in ROWS}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    groups = {i: i for i in prints}
    for _ in prints:
        groups = {i: min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: r.component_id for i, r in found.items()} == groups
    assert simhash.near_copies(none).count() == 0


def test_links_connect_all_near_fingerprints_also_in_large_cells(spark, monkeypatch):
    rng = np.random.default_rng(5)
    heads = rng.integers(0, 1 << 63, 12)
    prints = {int(h) for h in heads}
    for h in heads:
        for _ in range(25):  # chains of near copies, up to three bits at a time
            for b in rng.integers(0, 63, 3):
                h ^= np.int64(1) << b
            prints.add(int(h))
    monkeypatch.setattr(simhash, "TILE", 8)
    from ownerlens.llm.components import connected_components

    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = {p: p for p in prints}
    while True:
        lower = {p: min(groups[q] for q in prints if (p ^ q).bit_count() <= 3) for p in prints}
        if lower == groups:
            break
        groups = lower
    assert {p: found.get(p, p) for p in prints} == groups


def test_mix_meets_targets_and_caps(docs, none):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(ROWS)
    sizes = {r[0]: len(re.findall(r"[^ \t-\r]+", r[1] or "")) for r in ROWS}
    source = {r[0]: r[3] for r in ROWS}
    for r in rows:
        own = [q for q in rows if source[q.doc_id] == source[r.doc_id]]
        assert r["size"] == sizes[r.doc_id] and r.source_size == sum(q["size"] for q in own)
        assert 0 <= r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        assert abs(sum(q.taken for q in own) - r.target) <= 1
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert mixing.mix_sources(none).count() == 0
    taken = {r.doc_id: r.taken for r in rows}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    for i, n in taken.items():
        assert sum(len((r.text or "").split()) for r in mixed.where(f"doc_id = {i}").collect()) == n


def test_packing_is_an_exact_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    for i, text, *_ in ROWS:
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= packing.CAPACITY
    assert packing.pack_documents(none, path).count() == 0


def test_url_rules(spark):
    cases = {
        "http://A.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "ftp://m.example.com/de/#a": ("m.example.com", "/de/", "example.com/de/", "block"),
        "x://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(cases)], "page_id int, url string, rule string")
    found = url_filter.judge_urls(pages, url_filter.url_rules(spark)).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == dict(enumerate(cases.values()))


def test_personal_data_patterns_and_model(docs, none):
    model = personal_data.train_crf()
    found = by_id(personal_data.find_personal_data(docs, model))
    assert found[10].spans == "email:5:20,ip:24:33,phone:45:62"
    assert all(found[i].spans == "" for i in found if i != 10)
    assert personal_data.find_personal_data(none, model).count() == 0
    # Invented, and not among the labelled examples.
    held_out = {
        "you can call (312) 555-0100 tonight": "(312) 555-0100",
        "Ask joe42 (at) site (dot) com for it": "joe42 (at) site (dot) com",
        "there were 12 of them (34) on 2020-02-03": None,
    }
    for text, span in held_out.items():
        _, part = next(textbytes.text_slices(pa.array([text])))
        spans = personal_data._looser_spans(model, part).get(0, [])
        assert [text[a:b] for a, _, b in spans] == ([span] if span else [])


def test_viterbi_in_stretches_equals_whole_chains():
    model = personal_data.train_crf(rounds=30)
    scores = np.random.default_rng(1).normal(0, 3, (300, len(personal_data.TAGS))).astype(np.float32)
    scores[:, 0] += model.sure * 0.8
    first = np.array([0, 0, 50, 51, 300])
    tags = personal_data.decode(model, scores, first)
    for a, b in zip(first, first[1:]):
        if a < b:
            best, came = scores[a] + model.changes[0], []
            for t in range(a + 1, b):
                came.append((best[:, None] + model.changes).argmax(axis=0))
                best = (best[:, None] + model.changes).max(axis=0) + scores[t]
            path = [int(best.argmax())]
            for back in reversed(came):
                path.append(int(back[path[-1]]))
            assert tags[a:b].tolist() == path[::-1]


def test_languages_and_rejections(spark, none):
    texts = {"en": PROSE, "fr": "Il est dans la maison avec les enfants et le chien qui est au jardin. ", "de": "Das Haus ist nicht groß und die Tür ist mit dem Schlüssel zu. "}
    rows = [(i, t * 3, l, "s") for i, (l, t) in enumerate(list(texts.items()) * 5)]
    rows += [(90, texts["fr"] * 3, "en", "s"), (91, None, "en", None), (92, "", None, "s")]
    found = by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")))
    assert all(found[i].language == rows[i][2] and found[i].kept for i in range(15))
    assert found[90].language == "fr" and not found[91].kept and not found[92].kept
    assert language.identify_languages(none).count() == 0


def test_quality_on_held_out_texts(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_medium, "labels.parquet"))
    model = quality.fit_quality(docs, labels.where("doc_id % 4 <> 0"))
    assert model.thresholds[0] < model.thresholds[1]
    held = quality.grade_texts(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    right = sum(r.kept == (r.quality == 1 and r.toxic == 0) for r in held)
    assert right / len(held) > 0.8


def test_edited_fingerprints(docs, none):
    found = by_id(spot_signatures.edited_fingerprints(docs))
    order = sorted(ROWS, reverse=True, key=lambda r: r[0])
    for k, (i, text, *_) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text) and 0 <= found[i].near_edited <= 1
    assert found[5].fingerprint == found[6].fingerprint
    assert found[10].near_next < 0.5 < found[4].near_next
    assert spot_signatures.edited_fingerprints(none).count() == 0


def test_similar_texts_match_all_pairs(spark, none):
    rng = np.random.default_rng(8)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprstvz" for b in "aeiou" for c in "bdfgklmnprst"]
    texts = [None, "", "the", "of the of"]
    for size in (3, 12, 40, 90):
        for _ in range(6):
            text = list(rng.choice(words[:200], size))
            for _ in range(7):  # invented texts that drift away from the first one
                texts.append(" the ".join(text))
                for at in rng.integers(0, len(text), 1 + len(text) // 8):
                    text[at] = rng.choice(words)
                text = text + list(rng.choice(words, rng.integers(0, 1 + size // 4)))
    order = rng.permutation(len(texts))
    docs = spark.createDataFrame([(int(i), t) for i, t in zip(order, texts)], "doc_id long, text string")
    sets = {r.doc_id: set(r.found) for r in docs.select("doc_id", spot_signatures.signatures(docs.text).alias("found")).collect()}
    for least in (0.5, 0.8):
        near = {i: [j for j in sets if len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j])] for i in sets}
        groups = {i: i for i in sets}
        while groups != (lower := {i: min(groups[j] for j in near[i]) for i in sets}):
            groups = lower
        assert 10 < len(set(groups.values())) < len(texts)
        found = spot_signatures.similar_texts(docs, least=least).collect()
        assert {r.doc_id: r.class_id for r in found} == groups
    assert spot_signatures.similar_texts(none).count() == 0


def test_rows_without_an_id_stay_in_the_mix(spark):
    rows = [(None, "one two three", "a"), (None, "four five", "a"), (1, "six", "a"), (1, "seven eight", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == 12  # 1.5 times the words
    assert {r.text for r in mixed.collect()} >= {r[1] for r in rows}


def test_one_row_of_each_text_stays_in_the_pipeline(spark):
    import corpus_pipeline

    rows = [(1, "a b"), (1, "a b"), (2, "a  b"), (None, "a b"), (None, "c"), (None, "c"), (1, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.first_copies(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b"), (1, "d"), (None, "c")]
    near = corpus_pipeline.near_copy_heads(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, near), key=str) == [(1, "a b"), (1, "d"), (None, "c")]


def test_repeated_pages_are_all_judged(spark):
    pages = spark.createDataFrame([(1, "http://example.net/")] * 3 + [(None, None)] * 2, "page_id int, url string")
    found = url_filter.judge_urls(pages, url_filter.url_rules(spark)).collect()
    assert sorted(r.verdict for r in found) == ["allow"] * 2 + ["block"] * 3
