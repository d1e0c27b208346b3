"""Ranked search of texts by terms, with sketches that bound what a document can score.

A term adds to a document's score its weight, which falls with the number of documents that
hold it, times an impact that grows with its occurrences there and shrinks with the document's
length.  Impacts don't depend on the query, so each document folds them into a sketch: terms are
hashed to ``SLOTS`` places, and a place keeps the maximum of its terms.  A sketch stores
occurrences, one byte each, since the impact grows with them, and only places that have any.

For a query, the weighted sum of the places of its terms is never below the document's score.
Texts are read again and scored exactly by falling bound: first the ``FIRST`` documents with the
highest bounds, whose scores give a threshold, then all others whose bound reaches it.  Nothing
else can be among the best, so the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerlens.llm.documents import read_documents
from ownerlens.llm.textbytes import Texts, find_words, text_slices, xxh64
from ownerlens.sources.tables import table_path
from ownerlens.workspace import materialize

BEST = 10
# As many as two bytes can number: long documents then leave most places to one term.
SLOTS = 1 << 16
FIRST = 64
# Queries that are searched for at once; more are taken block by block.
QUERIES = 1000
# Occurrences from here on are stored as this many, and then bound by the impact's limit.
MANY = 255
LIMIT = 1_000_000
# Terms in one row of the vocabulary, and documents whose bounds are held at once.
VOCABULARY_ROW = 1 << 17
DOCUMENTS = 512

# Terms are runs of digits, letters and all characters beyond ASCII.  Other bytes
# become spaces and A-Z lower case.
_FOLDED = np.array(
    [b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


@dataclass
class Terms:
    """Distinct terms of each text by hash, sorted by text and hash."""

    text: np.ndarray
    hashes: np.ndarray
    occurrences: np.ndarray
    # Terms of each text with repeats.
    lengths: np.ndarray


def find_terms(texts: Texts) -> Terms:
    folded = Texts(_FOLDED[texts.data], texts.offsets)
    words = find_words(folded)
    hashes = xxh64(folded.data, words.starts, words.ends)
    for start, stop in zip(words.first, words.first[1:]):
        hashes[start:stop].sort()
    lengths = np.diff(words.first)
    text = np.repeat(np.arange(len(texts)), lengths)
    starts = _starts(text, hashes)
    return Terms(text[starts], hashes[starts], np.diff(np.append(starts, len(text))), lengths)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(new)


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Places of terms; they rise with the hash."""
    return (hashes // np.uint64(2**64 // SLOTS)).astype(np.int64)


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``values`` as binary rows that end at ``ends``."""
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


_INDEX = "text string, length bigint, slots binary, most binary, terms array<bigint>, documents array<bigint>"
_NAMES = ["id", "text", "length", "slots", "most", "terms", "documents"]


def index_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document that has terms, with its sketch, and rows of the vocabulary.

    Vocabulary rows, which alone have ``terms``, say in how many documents a task found each term.
    """
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                found = find_terms(texts)
                slot = _slots(found.hashes)
                starts = _starts(found.text, slot)
                most = np.maximum.reduceat(found.occurrences, starts) if len(starts) else found.occurrences
                full = np.flatnonzero(found.lengths)
                ends = np.searchsorted(found.text[starts], full, "right")
                columns = [
                    *(c.slice(row, len(texts)).take(pa.array(full)) for c in batch.columns),
                    pa.array(found.lengths[full]),
                    _binary(slot[starts].astype("<u2"), ends),
                    _binary(np.minimum(most, MANY).astype(np.uint8), ends),
                    pa.nulls(len(full), pa.list_(pa.int64())),
                    pa.nulls(len(full), pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, _NAMES)
                seen.append(found.hashes)
                counts.append(np.ones(len(found.hashes), np.int64))
                if sum(map(len, seen)) > 4 * VOCABULARY_ROW:
                    seen, counts = _merged(seen, counts)
                if len(seen[0]) > 2 * VOCABULARY_ROW:
                    yield from _vocabulary(batch.schema, seen, counts)
                    seen, counts = [], []
        if seen:
            yield from _vocabulary(batch.schema, *_merged(seen, counts))

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = named.mapInArrow(run, f"id {kind.simpleString()}, {_INDEX}")
    return materialize(found.withColumn("row", F.monotonically_increasing_id()), "term-sketches")


def _merged(seen: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    hashes, counted = np.concatenate(seen), np.concatenate(counts)
    order = np.argsort(hashes)
    hashes, counted = hashes[order], counted[order]
    starts = _starts(hashes)
    return [hashes[starts]], [np.add.reduceat(counted, starts) if len(starts) else counted]


def _vocabulary(schema: pa.Schema, seen: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(seen[0]), VOCABULARY_ROW):
        terms, documents = seen[0][at : at + VOCABULARY_ROW].view(np.int64), counts[0][at : at + VOCABULARY_ROW]
        columns = [
            *(pa.nulls(1, t) for t in (*schema.types, pa.int64(), pa.binary(), pa.binary())),
            *(pa.ListArray.from_arrays(np.array([0, len(x)], np.int32), x) for x in (terms, documents)),
        ]
        yield pa.RecordBatch.from_arrays(columns, _NAMES)


@dataclass
class Queries:
    """Distinct terms of a block of queries: entry i is a term of query ``query[i]``."""

    query: np.ndarray
    # Place of the term in ``hashes``, which is sorted and distinct.
    term: np.ndarray
    hashes: np.ndarray

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are terms of a query, and their places."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        held = np.flatnonzero(self.hashes[at] == hashes)
        return held, at[held]


def read_queries(texts: list[str | None]) -> Queries:
    found = [find_terms(t) for _, t in text_slices(pa.array(texts, pa.string()), 1 << 62)]
    hashes, term = np.unique(found[0].hashes, return_inverse=True)
    return Queries(found[0].text, term, hashes)


@dataclass
class Scoring:
    """What the score of a term depends on besides the document: counts over the corpus, and weights."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, occurrences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        damping = 100 - 90 + (90 * lengths * self.documents) // self.terms
        return (1_000_000_000 * occurrences) // (1000 * occurrences + 8 * damping)


def corpus_scoring(index: DataFrame, queries: Queries) -> Scoring:
    """Weights of the queries' terms from the documents that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, documents = (c.flatten().to_numpy() for c in batch.columns)
            held, at = queries.lookup(terms.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(documents[held])], ["term", "documents"])

    counts = index.where("terms IS NOT NULL").select("terms", "documents").mapInArrow(run, "term bigint, documents bigint")
    total = index.where("terms IS NULL").agg(F.count(F.lit(1)), F.sum("length")).first()
    n = total[0]
    weights = np.zeros(len(queries.hashes), np.int64)
    for term, held in counts.groupBy("term").agg(F.sum("documents")).toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * held + 1)))
    return Scoring(n, total[1] or 1, weights)


def _bounds(batch: pa.RecordBatch, queries: Queries, scoring: Scoring) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, bounds by query and document) for a few documents at a time."""
    # Only places that some query looks up are unfolded.
    used, place = np.unique(_slots(queries.hashes), return_inverse=True)
    column = np.full(SLOTS, -1)
    column[used] = np.arange(len(used))
    each = np.split(queries.term, np.searchsorted(queries.query, np.arange(1, queries.query.max() + 1)))
    for at in range(0, batch.num_rows, DOCUMENTS):
        part = batch.slice(at, DOCUMENTS)
        rows, lengths = part.column(0).to_numpy(), part.column(1).to_numpy()
        slot, most = (np.frombuffer(b"".join(part.column(i).to_pylist()), t) for i, t in ((2, "<u2"), (3, np.uint8)))
        places = [len(x) for x in part.column(3).to_pylist()]
        document = np.repeat(np.arange(len(rows)), places)
        slot = column[slot]
        slot, most, document = (x[slot >= 0] for x in (slot, most, document))
        impacts = np.where(most < MANY, scoring.impacts(most.astype(np.int64), lengths[document]), LIMIT)
        # Whole numbers well below 2^53, so sums of them are exact.
        sketch = np.zeros((len(used), len(rows)))
        sketch[slot, document] = impacts
        yield rows, np.stack([scoring.weights[terms].astype(float) @ sketch[place[terms]] for terms in each])


def _highest_bounds(index: DataFrame, queries: Queries, scoring: Scoring, first: int) -> DataFrame:
    """(query, row) of the ``first`` documents with the highest bounds for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for rows, bounds in _bounds(batch, queries, scoring):
                rows = np.broadcast_to(rows, bounds.shape)
                if kept:
                    rows, bounds = np.hstack([kept[0][0], rows]), np.hstack([kept[0][1], bounds])
                if rows.shape[1] > first:
                    top = np.argpartition(-bounds, first - 1, axis=1)[:, :first]
                    rows, bounds = np.take_along_axis(rows, top, 1), np.take_along_axis(bounds, top, 1)
                kept = [(rows, bounds)]
        for rows, bounds in kept:
            query, place = np.nonzero(bounds)
            columns = [query, rows[query, place], bounds[query, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "row", "bound"])

    found = _sketches(index).mapInArrow(run, "query bigint, row bigint, bound double")
    order = Window.partitionBy("query").orderBy(F.desc("bound"), "row")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= first).select("query", "row")


def _bounds_from(index: DataFrame, queries: Queries, scoring: Scoring, least: np.ndarray) -> DataFrame:
    """(query, row) of all documents whose bound reaches the query's ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, bounds in _bounds(batch, queries, scoring):
                query, place = np.nonzero(bounds >= least[: len(bounds), None])
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(rows[place])], ["query", "row"])

    return _sketches(index).mapInArrow(run, "query bigint, row bigint")


def _sketches(index: DataFrame) -> DataFrame:
    return index.where("terms IS NULL").select("row", "length", "slots", "most")


def _exact_scores(index: DataFrame, pairs: DataFrame, queries: Queries, scoring: Scoring, best: int) -> DataFrame:
    """(query, id, row, score, rank) of each query's best documents among ``pairs`` (query, row)."""
    kind = index.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(2)):
                found = find_terms(texts)
                held, term = queries.lookup(found.hashes)
                value = scoring.impacts(found.occurrences[held], found.lengths[found.text[held]])
                value *= scoring.weights[term]
                first = np.searchsorted(found.text[held], np.arange(len(texts) + 1))
                scores = np.zeros(len(queries.hashes), np.int64)
                out: list[tuple[int, int, int]] = []
                for i, asked in enumerate(batch.column(3).slice(at, len(texts)).to_pylist()):
                    own = slice(first[i], first[i + 1])
                    scores[term[own]] = value[own]
                    for query in asked:
                        a, b = np.searchsorted(queries.query, (query, query + 1))
                        out.append((query, at + i, int(scores[queries.term[a:b]].sum())))
                    scores[term[own]] = 0
                query, row, score = (pa.array(x, pa.int64()) for x in zip(*out))
                columns = [query, batch.column(0).take(row), batch.column(1).take(row), score]
                yield pa.RecordBatch.from_arrays(columns, ["query", "id", "row", "score"])

    asked = pairs.groupBy("row").agg(F.collect_list("query").alias("queries"))
    texts = index.select("row", "id", "text").join(asked, "row").select("id", "row", "text", "queries")
    scores = texts.mapInArrow(run, f"query bigint, id {kind}, row bigint, score bigint").where("score > 0")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    best: int = BEST,
) -> DataFrame:
    """(query id, rank, document id, score) of the ``best`` documents for each query.

    Only documents with a score above 0 are listed, so a query may have fewer or none.  Equal
    scores go by the smaller document id, documents without an id last.  Null and empty texts
    have no terms.  Repeated documents and repeated queries each count.
    """
    spark = docs.sparkSession
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((queries, query_id_col), (docs, id_col))]
    found = spark.createDataFrame([], f"`{query_id_col}` {kinds[0]}, rank int, `{id_col}` {kinds[1]}, score bigint")
    index = None
    rows = queries.select(query_id_col, query_text_col).toLocalIterator()
    while block := list(islice(rows, QUERIES)):
        asked = read_queries([text for _, text in block])
        if len(asked.hashes) == 0:
            continue
        index = index or index_documents(docs, id_col, text_col)
        scoring = corpus_scoring(index, asked)
        # At most QUERIES times FIRST pairs.
        first = materialize(_highest_bounds(index, asked, scoring, FIRST), "first-documents")
        least = np.ones(len(block))
        for row in _exact_scores(index, first, asked, scoring, best).where(F.col("rank") == best).toLocalIterator():
            least[row.query] = row.score
        reached = materialize(_bounds_from(index, asked, scoring, least), "reached-documents")
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"query bigint, name {kinds[0]}")
        top = _exact_scores(index, reached, asked, scoring, best).join(names, "query")
        found = found.unionByName(
            top.select(F.col("name").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
        )
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
