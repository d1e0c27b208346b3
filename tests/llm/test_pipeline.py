"""The corpus pipeline's stages over odd tables, and all of them in turn."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ownerlens.llm.documents import row_column, with_row_ids
from ownerlens.workspace import materialize

# Invented documents; the extra columns have names that stages use themselves.
ENGLISH = "The house on the hill is old and the garden of the house was left to the birds for ten years. "
PAINTER = "A painter lived in that tower and sold all her work to people who came by with their children. "
FRENCH = "Il est dans la maison avec les enfants et le chien qui est au jardin de la tour. "
MARKET = "Nous avons vu le marché de la ville et nous y avons pris du pain pour tout le monde. "
EXTRA = "row_id long, size string, taken string, time string, key string, `a.b` string, row string, doc string"
SCHEMA = f"doc_id long, text string, lang string, source string, {EXTRA}"
CLASH = (7, "s", "t", "t", "k", "ab", "r", "d")
ROWS = [
    (1, ENGLISH * 3, "en", "a", *CLASH),
    (1, ENGLISH * 3, "en", "a", *CLASH),
    (2, PAINTER * 4, "en", "b", *CLASH),
    (None, FRENCH * 3, "fr", "b", *CLASH),
    (None, MARKET * 5, "fr", None, *CLASH),
    (5, None, None, None, *[None] * 8),
    (6, "", "en", "a", *CLASH),
]
STAGES = [f for _, f in corpus_pipeline.STAGES[:-1]]


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(spark.createDataFrame(ROWS, SCHEMA), "test-documents")


def own(rows, names):
    return sorted(tuple(r[n] for n in names) for r in rows)


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_columns_of_any_name(spark, docs, stage):
    found = stage(spark, docs, "")
    assert [c for c in found.columns if c != row_column(found)] == docs.columns
    rows = found.collect()
    assert {r.text for r in rows if r.text} == {r[1] for r in ROWS if r[1]} or stage is corpus_pipeline.mixed_sources
    assert {tuple(r)[4:12] for r in rows if r.text} == {CLASH}


def test_only_repeated_and_wordless_documents_go(spark, docs):
    kept = corpus_pipeline.known_languages(spark, docs, "")
    assert sorted(len(r.text) for r in kept.collect()) == sorted(len(r[1]) for r in ROWS if r[1])
    kept = corpus_pipeline.first_copies(spark, materialize(kept, "test-stage"), "")
    assert sorted(len(r.text) for r in kept.collect()) == sorted({len(r[1]) for r in ROWS if r[1]})


def test_row_names_survive_a_round_trip_and_ignore_other_columns(spark, docs):
    named, row = with_row_ids(docs)
    assert row not in docs.columns and named.select(row).distinct().count() == len(ROWS)
    again, same = with_row_ids(materialize(named, "test-names"))
    assert same == row and again.columns == named.columns


def test_mix_takes_half_of_all_words_again(spark, docs):
    words = lambda rows: sum(len((r.text or "").split()) for r in rows)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    assert words(mixed) == pytest.approx(1.5 * words(docs.collect()), abs=3)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_empty_tables_pass_through(spark, docs, stage):
    assert stage(spark, docs.where("false"), "").collect() == []


def test_all_stages_in_turn(spark, sf_small):
    pieces = corpus_pipeline.run(spark, sf_small).toPandas()
    known = {r.doc_id for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()}
    assert set(pieces.doc_id) <= known and len(pieces) > 100
    for _, own_pieces in pieces.groupby("sequence_id"):
        own_pieces = own_pieces.sort_values("offset")
        assert (own_pieces.offset == own_pieces.length.cumsum() - own_pieces.length).all()
        assert own_pieces.length.sum() <= 2048
