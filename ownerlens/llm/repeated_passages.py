"""Passages that earlier documents already hold, found by merging Burrows-Wheeler transforms.

A passage counts as repeated when a string of ``WINDOW`` bytes starts in a document with a
smaller id too.  Every window is filed under its anchor, the least hash of the short strings in
it, so equal windows meet wherever they stand.  Neighbouring windows with one anchor form a
piece.  Of equal pieces only the first document's goes on; the others are repeated as a whole.

First pieces whose anchor other pieces share are brought together.  Each task takes them in
blocks of whole anchors, transforms two shards of a block and merges the transforms: the
interleave of the shards' suffixes is refined by a few symbols a round, putting it in order by the
symbols in front.  After WINDOW symbols, suffixes in one interval have a window in common, and the
least id in the interval tells for whom it is a repeat.

An anchor with more than ``CROWD`` different pieces is split into single windows, each filed
under its own hash.  Such a group holds copies of one window, of which a task keeps the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerlens.llm.documents import read_documents
from ownerlens.llm.textbytes import Texts, text_slices
from ownerlens.workspace import materialize

WINDOW = 50
ANCHOR = 20
CROWD = 4096
# Windows in a piece at most; only texts that repeat themselves reach it.
LONGEST = 32
# Symbols by which a round refines the interleave; it divides WINDOW.
STEP = 5
# Bytes of text worked on at once, few enough for a core's cache.
SLICE = 1 << 18
# Strings compared at once, apart from those that complete an anchor.
BLOCK = 2000
# Stands for a missing id, so that such rows come after all others.
LAST_ID = (1 << 63) - 1

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Pieces:
    """Runs of ``count`` windows from byte ``start`` on, each in text ``row``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray

    def keys(self) -> np.ndarray:
        return row_keys(self.row, self.digest)


def row_keys(row: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """One number for a piece within a text."""
    with np.errstate(over="ignore"):
        return (digest.view(np.uint64) ^ (row.astype(np.uint64) * _A)) * _B


def _digests(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges of a piece's length; the last eight bytes fill up shorter ones."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    digest = (stop - start).astype(np.uint64)
    with np.errstate(over="ignore"):
        for skip in range(0, LONGEST + WINDOW - 1, 8):
            digest ^= eight[np.minimum(start + skip, stop - 8)]
            digest *= _A
            digest ^= digest >> np.uint64(32)
        digest *= _B
    return (digest ^ (digest >> np.uint64(29))).view(np.int64)


def find_pieces(texts: Texts) -> Pieces:
    data, offsets = np.ascontiguousarray(texts.data), texts.offsets
    if len(data) < WINDOW:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, none, none)
    grams = len(data) - ANCHOR + 1
    parts = [np.ndarray((grams,), "<u8", data, at, (1,)) for at in (0, 8, ANCHOR - 8)]
    with np.errstate(over="ignore"):
        least = parts[0] * _A
        for part in parts[1:]:
            least ^= least >> np.uint64(32)
            least += part
            least *= _B
        least ^= least >> np.uint64(31)
    # Least hash over the grams of each window, by doubling the span.
    span, width = 1, WINDOW - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    stops = np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1])
    edges = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, offsets[:-1], stops]))
    start = edges[:-1]
    row = np.searchsorted(offsets, start, "right") - 1
    inside = start < stops[np.minimum(row, len(stops) - 1)]
    start, row, count = start[inside], row[inside], np.diff(edges)[inside]
    cuts = -(-count // LONGEST)
    if len(cuts) and cuts.max() > 1:
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        start, row, count = (np.repeat(x, cuts) for x in (start, row, count))
        start, count = start + nth * LONGEST, np.minimum(count - nth * LONGEST, LONGEST)
    return Pieces(row, start, count, least[start].view(np.int64), _digests(data, start, start + count + WINDOW - 1))


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, piece, doc), each piece once per text."""
    for batch in batches:
        for row, texts in text_slices(batch.column(1), SLICE):
            pieces = find_pieces(texts)
            once = np.unique(pieces.keys(), return_index=True)[1]
            doc = batch.column(0).take(pa.array(pieces.row[once] + row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(pieces.anchor[once]), pa.array(pieces.digest[once]), doc], ["anchor", "piece", "doc"]
            )


def _listed(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each list entry, and the entries."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten()


def _take_ranges(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """Byte ranges of ``data`` as binary values."""
    ends = np.concatenate([[0], np.cumsum(length)])
    at = np.repeat(start - ends[:-1], length) + np.arange(ends[-1])
    return pa.Array.from_buffers(
        pa.binary(), len(start), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[at])]
    )


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of first pieces to be compared; those of crowded anchors window by window."""
    names = ["anchor", "doc", "piece", "base", "single", "bytes"]
    for batch in batches:
        for row, texts in text_slices(batch.column(1), SLICE):
            pieces = find_pieces(texts)
            unique = np.unique(pieces.keys(), return_index=True)
            for column, single in ((2, False), (3, True)):
                rows, digests = _listed(batch.column(column).slice(row, len(texts)))
                wanted = row_keys(rows, digests.to_numpy(zero_copy_only=False))
                at = unique[1][np.isin(unique[0], wanted)]
                start, count, anchor = pieces.start[at], pieces.count[at], pieces.anchor[at]
                base = np.zeros(len(at), np.int64)
                if single:
                    base = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    at, start = np.repeat(at, count), np.repeat(start, count) + base
                    count = np.ones(len(at), np.int64)
                    anchor = _digests(texts.data, start, start + WINDOW)
                columns = [
                    pa.array(anchor),
                    batch.column(0).take(pa.array(pieces.row[at] + row)),
                    pa.array(pieces.digest[at]),
                    pa.array(base.astype(np.int32)),
                    pa.array(np.full(len(at), single)),
                    _take_ranges(texts.data, start, count + WINDOW - 1),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)


# Bits for a place in a shard, which bounds the suffixes merged at once.
BITS = 21
_PLACE = np.uint64((1 << BITS) - 1)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks of keys, and the order that sorts them; keys have room for a place above their bits."""
    keys = (keys << np.uint64(BITS)) | np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = (keys & _PLACE).astype(np.int64)
    keys >>= np.uint64(BITS)
    there = np.zeros(len(keys), np.uint64)
    np.cumsum(keys[1:] != keys[:-1], out=there[1:])
    rank = np.empty_like(there)
    rank[order] = there
    return rank, order


@dataclass
class Shard:
    """Suffixes of some strings in order of their first WINDOW symbols.

    ``front`` holds the STEP symbols before each, ``before`` and ``after`` how many symbols of its
    string stand before it and from it on.
    """

    order: np.ndarray
    front: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def leading(self, known: int) -> np.ndarray:
        """The suffixes that are ``known`` symbols short of the end of a window, where windows are read from."""
        return (self.before >= WINDOW - known) & (self.after >= known)


def transform(symbols: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Shard:
    """``begin`` and ``end`` give, for each symbol, where its string begins and its end mark stands."""
    at = np.arange(len(symbols))
    pad = np.zeros(8, np.uint8)
    padded = np.concatenate([pad, symbols, pad])
    drop = np.uint64(64 - 8 * STEP)
    ahead, front = (np.ndarray((len(symbols),), ">u8", padded, i, (1,)).astype(np.uint64) >> drop for i in (8, 8 - STEP))
    late = np.flatnonzero(end - at < STEP)
    beyond = (8 * (STEP - (end - at)[late])).astype(np.uint64)
    ahead[late] = (ahead[late] >> beyond) << beyond
    rank, order = _ranks(ahead)
    known = STEP
    while known < WINDOW:
        step = min(known, WINDOW - known)
        rank, order = _ranks((rank << np.uint64(BITS)) | rank[np.minimum(at + step, end)])
        known += step
    before, after = (x.astype(np.uint8)[order] for x in (at - begin, end - at))
    return Shard(order, front[order], before, after)


def merge(one: Shard, two: Shard) -> tuple[np.ndarray, np.ndarray]:
    """For all windows in merged order: whether it is of the second shard, and its interval.

    Windows are in one interval when they are equal.  A round steps back by STEP symbols and puts
    suffixes in order by those symbols, the interval they lead to and the shard.  Only suffixes
    that lead to a window are followed.
    """
    second = np.repeat([False, True], [np.count_nonzero(s.leading(0)) for s in (one, two)])
    interval = np.zeros(len(second), np.uint64)
    place = np.empty(len(second), np.uint64)
    for known in range(0, WINDOW, STEP):
        place[~second], place[second] = (s.front[s.leading(known)] for s in (one, two))
        place <<= np.uint64(BITS + 1)
        place |= (interval << np.uint64(1)) | second
        place.sort()
        second = (place & np.uint64(1)).astype(bool)
        place >>= np.uint64(1)
        np.cumsum(place[1:] != place[:-1], out=interval[1:])
    return second, interval.astype(np.int64)


def repeated_windows(strings: pa.Array, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows (string, first window, windows) that a string with a smaller id has too."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset :][: len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    length = np.diff(offsets) + 1
    stops = np.cumsum(length)
    symbols = np.zeros(int(stops[-1]), np.uint8)
    text = np.ones(len(symbols), bool)
    text[stops - 1] = False
    symbols[text] = data + np.uint8(1)  # UTF-8 has no byte 255; zero marks ends
    string = np.repeat(np.arange(len(strings)), length)
    begin, end = (stops - length)[string], (stops - 1)[string]
    half = int(stops[(len(strings) - 1) // 2])
    one = transform(symbols[:half], begin[:half], end[:half])
    two = transform(symbols[half:], begin[half:] - half, end[half:] - half)
    second, interval = merge(one, two)
    order = np.empty(len(second), np.int64)
    order[~second], order[second] = one.order[one.leading(WINDOW)], two.order[two.leading(WINDOW)] + half
    owner = doc[string[order]]
    first = np.minimum.reduceat(owner, np.flatnonzero(np.diff(interval, prepend=-1)))
    again = np.zeros(len(symbols) + 1, bool)
    again[order] = first[interval] < owner
    turns = np.flatnonzero(np.diff(again, prepend=False))
    start, stop = turns[::2], turns[1::2]
    return string[start], start - begin[start], stop - start


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs (doc, piece, base, count); rows arrive sorted by anchor and id."""

    def runs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows < 2:
            return
        table = table.combine_chunks()
        columns = {n: table[n].chunk(0) for n in table.column_names}
        string, skip, count = repeated_windows(columns["bytes"], columns["doc"].to_numpy())
        base = columns["base"].to_numpy()[string] + skip
        at = pa.array(string)
        yield pa.RecordBatch.from_arrays(
            [columns["doc"].take(at), columns["piece"].take(at), pa.array(base.astype(np.int32)), pa.array(count.astype(np.int32))],
            ["doc", "piece", "base", "count"],
        )

    held = None
    for batch in (batch.slice(at, BLOCK) for batch in batches for at in range(0, batch.num_rows, BLOCK)):
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held else table
        # Rows with one id bring the same strings, which lie side by side.
        keys = np.stack([table[n].to_numpy() for n in ("anchor", "doc", "piece", "base")])
        new = np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        if not new.all():
            table, keys = table.filter(pa.array(new)), keys[:, new]
        cut = int(np.searchsorted(keys[0], keys[0, -1]))
        if table["single"][-1].as_py():
            # Copies of one window: the first has the least id and serves for all that follow.
            yield from runs(table)
            held = table.slice(cut, 1)
        else:
            yield from runs(table.slice(0, cut))
            held = table.slice(cut)
    if held:
        yield from runs(held)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n_bytes, spans, kept) per text from its repeated pieces and runs."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        for row, texts in text_slices(batch.column(1), SLICE):
            size = len(texts.data)
            pieces = find_pieces(texts)
            keys = pieces.keys()
            order = np.argsort(keys)
            keys = keys[order]
            starts, stops = [], []
            for column in (2, 3):
                rows, found = _listed(batch.column(column).slice(row, len(texts)))
                digest, *run = (x.to_numpy(zero_copy_only=False) for x in (found.flatten() if column == 3 else [found]))
                # A piece may stand several times in its text: each run applies to all places.
                wanted = np.sort(row_keys(rows, digest)) if column == 2 else row_keys(rows, digest)
                low = np.searchsorted(keys, wanted)
                n = np.searchsorted(keys, wanted, "right") - low
                place = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
                base, count = (np.repeat(x, n) for x in run) if run else (0, pieces.count[place])
                starts.append(pieces.start[place] + base)
                stops.append(starts[-1] + count + WINDOW - 1)
            start, stop = np.concatenate(starts), np.concatenate(stops)
            depth = np.bincount(start, minlength=size + 1) - np.bincount(stop, minlength=size + 1)
            gone = np.cumsum(depth)[:size] > 0
            edge = np.zeros(size + 1, bool)
            edge[texts.offsets] = True
            begins = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
            ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
            owner = np.searchsorted(texts.offsets, begins, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(x - texts.offsets[owner]) for x in (begins, ends)], fields=list(span)
            )
            bounds = pa.array(np.searchsorted(begins, texts.offsets).astype(np.int32))
            left = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]
            kept = pa.Array.from_buffers(
                pa.binary(), len(texts), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(texts.data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(texts)), pa.array(np.diff(texts.offsets)),
                 pa.ListArray.from_arrays(bounds, spans), kept],
                ["id", "n_bytes", "spans", "kept"],
            )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_bytes, spans and kept per row: what to cut from each text, and what is left.

    ``id_col`` holds whole numbers.  Every byte within WINDOW bytes that also start in a row with a
    smaller id is cut; spans are the maximal cut runs (start, end) in UTF-8 bytes and kept is the
    rest.  All is judged on the texts as given.  Null texts are empty.  Rows with one id do not cut
    each other; rows without an id come after all others.  An empty table gives no rows.
    """
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc")
    texts = docs.select(number, F.col(text_col).alias("text"))
    filed = texts.mapInArrow(_filed, "anchor bigint, piece bigint, doc bigint").repartition("anchor")
    copies = Window.partitionBy("anchor", "piece").orderBy("doc")
    first = filed.withColumns({"first": F.first("doc").over(copies), "nth": F.row_number().over(copies)})
    pieces = F.count(F.when(F.col("nth") == 1, 1)).over(Window.partitionBy("anchor"))
    placed = first.withColumn("pieces", pieces).where("doc > first or pieces > 1")

    def those(condition: str):
        return F.collect_list(F.when(F.expr(condition), F.col("piece")))

    found = materialize(
        placed.groupBy("doc").agg(
            those("doc > first").alias("copies"),
            those(f"doc = first and pieces <= {CROWD}").alias("shared"),
            those(f"doc = first and pieces > {CROWD}").alias("crowded"),
        ),
        "repeated-pieces",
    )
    asked = found.where("size(shared) + size(crowded) > 0").select("doc", "shared", "crowded")
    strings = texts.join(asked, "doc").mapInArrow(
        _asked, "anchor bigint, doc bigint, piece bigint, base int, single boolean, bytes binary"
    )
    runs = strings.repartition("anchor").sortWithinPartitions("anchor", "doc", "piece", "base").mapInArrow(
        _compared, "doc bigint, piece bigint, base int, count int"
    )
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("piece", "base", "count")).alias("runs"))
    cuts = found.select("doc", "copies").join(runs, "doc", "left")
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), number)
        .join(cuts, "doc", "left")
        .select("id", "text", "copies", "runs")
        .mapInArrow(_removed, f"id {kind}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
        .withColumnRenamed("id", id_col)
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
