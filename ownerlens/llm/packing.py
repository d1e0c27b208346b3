"""Packing documents into token sequences of a fixed capacity, by harmonic classes.

A document's ids are cut into pieces: full sequences first, then halves, quarters and so on
of a sequence, and a last piece below ``CRUMB`` ids.  Pieces of length n belong to the class
of capacity // n pieces a sequence, and a sequence is closed once it has that many.  Every
task fills its own sequences and holds less than one open sequence per class, so memory does
not grow with the input.  What is open at a task's end is filled up across classes, and its
last ids go to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.documents import read_documents
from ownerlens.llm.textbytes import text_slices

CAPACITY = 2048
CRUMB = 64
END_ID = 1
# Chunks of text whose ids a worker remembers; above it, it forgets the half that it met least.
REMEMBERED = 250_000
# Chunks encoded at once; the tokenizer's answer takes far more memory than the ids.
LEARNED_AT_ONCE = 2048
# Bytes of text cut into chunks at once.
SLICE_BYTES = 1 << 21


class ChunkEncoder:
    """Token ids of texts, encoding each distinct chunk between white space once.

    The vocabulary drops white space and never joins across it, so the ids of a text
    are those of its chunks in turn.  Marks that end a chunk after an ASCII letter or digit
    are chunks of their own for the same reason.
    """

    def __init__(self, path: str):
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)
        # How often each chunk was met, later meetings counting more.
        self.met = np.zeros(1 << 16, np.float32)

    def _forget(self) -> None:
        have = len(self.places)
        keep = np.sort(np.argpartition(self.met[:have], have // 2)[have // 2 :])
        begin = np.where(keep > 0, self.ends[keep - 1], 0)
        counts = self.ends[keep] - begin
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(begin - ends + counts, counts) + np.arange(ends[-1])]
        self.ids[: len(ids)], self.ends[: len(keep)] = ids, ends
        self.met[: len(keep)] = self.met[keep] / 2
        chunks = list(self.places)
        self.places = {chunks[i]: at for at, i in enumerate(keep.tolist())}

    def _learn(self, chunks: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        have = len(self.places)
        start = int(self.ends[have - 1]) if have else 0
        ends = start + np.cumsum([len(x) for x in found])
        while len(self.ends) < have + len(chunks):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.met = np.concatenate([self.met, np.zeros_like(self.met)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[have : have + len(chunks)] = ends
        self.met[have : have + len(chunks)] = 0
        self.ids[start : ends[-1]] = np.fromiter((i for x in found for i in x), np.uint32, ends[-1] - start)
        self.places.update(zip(chunks, range(have, have + len(chunks))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and where each text's ids begin (with the end last)."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # the names of special ids have case
            texts = pc.ascii_lower(texts)
        texts = pc.replace_substring_regex(texts, r"([A-Za-z0-9])([.,!?;:#$%&*]+)(\s|$)", r"\1 \2\3")
        chunks = pc.ascii_split_whitespace(texts)
        coded = chunks.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.places) > REMEMBERED:
            self._forget()
        new = [c for c in distinct if c not in self.places]
        for at in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[at : at + LEARNED_AT_ONCE])
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        self.met[place] += 1
        place = place[coded.indices.to_numpy(zero_copy_only=False)]
        begin = np.where(place > 0, self.ends[place - 1], 0)
        counts = self.ends[place] - begin
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(begin - ends[:-1], counts) + np.arange(ends[-1])]
        words = chunks.offsets.to_numpy() - chunks.offsets[0].as_py()
        return ids, ends[words]


_ENCODER: list[ChunkEncoder] = []


def encoder(path: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept between tasks."""
    if not _ENCODER or _ENCODER[0].path != path:
        _ENCODER[:] = [ChunkEncoder(path)]
    return _ENCODER[0]


class Packer:
    """Sequences of one task.  A piece is (id, start, ids, ids of the document)."""

    def __init__(self, task: int):
        self.sequence = task << 33
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc, ids: np.ndarray) -> None:
        at, total = 0, len(ids)
        while at < total:
            left = total - at
            size = CAPACITY if left >= CAPACITY else left if left < CRUMB else 1 << (left.bit_length() - 1)
            pieces = self.open.setdefault(size, [])
            pieces.append((doc, at, ids[at : at + size], total))
            if len(pieces) == CAPACITY // size:
                self.close(self.open.pop(size))
            at += size

    def finish(self) -> None:
        """Fill what is open across classes; the last ids end in sequences without padding."""
        pieces = [p for size in sorted(self.open, reverse=True) for p in self.open[size]]
        left = sum(len(p[2]) for p in pieces)
        pieces.reverse()
        while left:
            room = size = CAPACITY if left >= CAPACITY else 1 << (left.bit_length() - 1)
            chosen = []
            while room:
                doc, start, ids, total = pieces.pop()
                chosen.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:], total))
                room -= len(chosen[-1][2])
            self.close(chosen)
            left -= size

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(schema)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: where its ids lie in the document and in which sequence.

    ``vocabulary`` is the path of a tokenizer file that all executors can open.  A document's ids
    end with END_ID, so an empty or null text has that one.  Returns ``id_col``, start, length,
    ids_crc32, doc_tokens, sequence_id and offset.  Repeated rows are packed each; an empty
    table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer, schema = encoder(vocabulary), Packer(TaskContext.get().partitionId()), None
        for batch in batches:
            schema = schema or pa.schema(
                [batch.schema.field(0), *[(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]]
            )
            texts = pc.fill_null(batch.column(1), "")
            for row, part in text_slices(texts, SLICE_BYTES):
                ids, at = coder.encode(texts.slice(row, len(part)))
                ids = np.insert(ids.astype("<u4"), at[1:], END_ID)
                at = at + np.arange(len(at))
                for i, doc in enumerate(batch.column(0).slice(row, len(part)).to_pylist()):
                    packer.add(doc, ids[at[i] : at[i + 1]])
                # Open pieces must not hold on to the whole slice's ids.
                packer.open = {n: [(*p[:2], p[2].copy(), p[3]) for p in ps] for n, ps in packer.open.items()}
                yield packer.take(schema)
        packer.finish()
        if schema:
            yield packer.take(schema)

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(
        run,
        f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    )
    return out.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed; the vocabulary is read from the folder named by TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, tables_dir), vocabulary)
