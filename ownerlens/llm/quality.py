"""A quality grade for every text, by ordinal regression on graded ratings.

Texts are rated 0 (toxic), 1 (poor) or 2 (good).  One weight per hashed text feature is
shared by all grades, and ordered thresholds cut the weighted sum into grades: the chance of a
grade of at most k is the logistic of threshold k less the sum.  The model gives an expected
grade and the chance of the top grade, by which texts are selected.

Features are the words of a text (present or not) and the shares of its byte trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.documents import read_documents
from ownerlens.llm.language import BINS, trigrams
from ownerlens.llm.textbytes import Texts, ascii_lower, find_words, sum_by_text, text_slices, xxh64
from ownerlens.sources.tables import table_path

GRADES = 3
# The model is fitted on at most this many rated texts, chosen by a hash of their ids.
RATED_TEXTS = 5000
WORD_BINS = 1 << 18
# Words in fewer rated texts than this have no weight.
LEAST_TEXTS = 8
LEAST_CHANCE = 0.5
_ROUNDS = 200


def word_bins(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the words' letters, digits and inner marks, and each text's first word."""
    data = ascii_lower(texts.data)
    words = find_words(texts)
    starts, ends = words.starts.copy(), words.ends.copy()
    mark = (data < 128) & ~((data >= 97) & (data <= 122)) & ~((data >= 48) & (data <= 57))
    for _ in range(4):  # marks round a word, as in "(word)..."
        starts += (starts < ends - 1) & mark[np.minimum(starts, len(data) - 1)]
        ends -= (starts < ends - 1) & mark[ends - 1]
    return (xxh64(data, starts, ends) >> np.uint64(46)).astype(np.int64), words.first


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(grade, bins, values) of rated texts: word bins after the trigram bins."""
    for batch in batches:
        out = []
        for _, texts in text_slices(batch.column(1)):
            (tri, tri_first), (word, word_first) = trigrams(texts), word_bins(texts)
            for i in range(len(texts)):
                bins, n = np.unique(tri[tri_first[i] : tri_first[i + 1]], return_counts=True)
                own = np.unique(word[word_first[i] : word_first[i + 1]])
                values = np.concatenate([np.sqrt(n / max(n.sum(), 1)), np.ones(len(own))])
                out.append((np.concatenate([bins.astype(np.int32), own.astype(np.int32) + BINS]), values.astype(np.float32)))
        columns = [batch.column(0), pa.array([o[0] for o in out], pa.list_(pa.int32())), pa.array([o[1] for o in out], pa.list_(pa.float32()))]
        yield pa.RecordBatch.from_arrays(columns, ["grade", "bins", "values"])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """Weights per feature and GRADES - 1 rising thresholds."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights.astype(np.float32), thresholds

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """Chance of each text to have a grade above 0, 1, ... (text, GRADES - 1)."""
        return 1 - _logistic(self.thresholds[None] - sums[:, None])


def fit(rated: list[tuple[int, np.ndarray, np.ndarray]]) -> OrdinalModel:
    """Maximum likelihood with a small penalty on the weights, by Adam steps over all rated texts."""
    size = BINS + WORD_BINS
    weights, thresholds = np.zeros(size), np.array([-2.0, -0.5])
    if not rated:
        return OrdinalModel(weights, thresholds)
    grade = np.array([r[0] for r in rated])
    row = np.repeat(np.arange(len(rated)), [len(r[1]) for r in rated])
    feature = np.concatenate([r[1] for r in rated]).astype(np.int64)
    value = np.concatenate([r[2] for r in rated]).astype(np.float64)
    common = (np.bincount(feature, minlength=size) >= LEAST_TEXTS)[feature]
    row, feature, value = row[common], feature[common], value[common]
    used, feature = np.unique(feature, return_inverse=True)
    theta = np.zeros(len(used) + GRADES - 1)
    theta[-2:] = -2.0, np.log(1.5)  # the first threshold, and the log of the step to the next
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, _ROUNDS + 1):
        w, low = theta[:-2], theta[-2]
        high = low + np.exp(theta[-1])
        z = np.bincount(row, value * w[feature], len(rated))
        cut = np.stack([np.full(len(rated), -1e3), low - z, high - z, np.full(len(rated), 1e3)])
        f = _logistic(cut)
        f[0], f[-1] = 0, 1
        i = np.arange(len(rated))
        upper, lower = f[grade + 1, i], f[grade, i]
        chance = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_sum = (up - down) / len(rated)  # of the loss, by z
        by_low = -(np.where(grade == 0, up, 0) - np.where(grade == 1, down, 0)).mean()
        by_high = -(np.where(grade == 1, up, 0) - np.where(grade == 2, down, 0)).mean()
        slope = np.concatenate([
            np.bincount(feature, value * by_sum[row], len(used)) + 1e-4 * w, [by_low + by_high, by_high * (high - low)]
        ])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights[used] = theta[:-2]
    return OrdinalModel(weights, np.array([theta[-2], theta[-2] + np.exp(theta[-1])]))


def rated_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(grade, text) of a bounded sample of the rated documents."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    chosen = (
        labels.where("quality is not null and toxic is not null")
        .select("doc_id", grade.alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "grade")
        .limit(RATED_TEXTS)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")


def fit_quality(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    rows = rated_texts(docs, labels).mapInArrow(_features, "grade int, bins array<int>, values array<float>").toArrow()
    parts = [c.combine_chunks() for c in (rows["bins"], rows["values"])]
    return fit([(g, b.values.to_numpy(), v.values.to_numpy()) for g, b, v in zip(rows["grade"].to_pylist(), *parts)])


def grade_texts(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, expected_grade, top_chance, clean_chance, kept) per row.

    ``kept`` selects texts whose chance of not being toxic and of the top grade are both at least LEAST_CHANCE.
    A text without words (null, empty, blank) gets the grade of a text with no feature.
    Repeated rows get equal results; an empty table gives no rows.
    """
    by_trigram, by_word = model.weights[:BINS], model.weights[BINS:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, GRADES - 1))]
            for _, texts in text_slices(batch.column(1)):
                tri, first = trigrams(texts)
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                weighty = by_trigram[tri] != 0
                slot, n = np.unique(owner[weighty] * BINS + tri[weighty], return_counts=True)
                total = np.maximum(np.diff(first), 1)
                sums = np.bincount(slot // BINS, by_trigram[slot % BINS] * np.sqrt(n / total[slot // BINS]), len(texts))
                word, first = word_bins(texts)
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                weighty = by_word[word] != 0
                slot = np.unique(owner[weighty] * WORD_BINS + word[weighty])
                sums = sums + np.bincount(slot // WORD_BINS, by_word[slot % WORD_BINS], len(texts))
                parts.append(model.chances(sums))
            above = np.concatenate(parts)
            columns = [batch.column(0), *map(pa.array, (above.sum(axis=1), above[:, -1].copy(), above[:, 0].copy()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "expected_grade", "top_chance", "clean_chance"])

    kind = docs.schema[id_col].dataType.simpleString()
    graded = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"id {kind}, expected_grade double, top_chance double, clean_chance double"
    )
    kept = (F.col("top_chance") >= LEAST_CHANCE) & (F.col("clean_chance") >= LEAST_CHANCE)
    return graded.withColumn("kept", kept).withColumnRenamed("id", id_col)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document graded by a model fitted on the rated ones."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return grade_texts(docs, fit_quality(docs, labels))
