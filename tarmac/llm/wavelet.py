"""Token-id archives as wavelet matrices.

A shard holds the ids of some thousand documents as one bit-plane per bit of an id, the most
significant first, each plane ordered by the planes before it.  With the counts of set bits
at block starts, a shard answers from its compressed form which id stands at a position,
how often an id occurs, and where.  An archive is a folder of Parquet files with one row per
shard, so it lies on any storage that Spark writes to.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tokens import tokenizer_spec, with_end, word_encoder
from tarmac.session import run_folder

#: A shard is closed once it holds so many ids; documents are never split.
SHARD_TOKENS = 1 << 18
#: Bits between two stored counts of set bits.
BLOCK_BITS = 512
END_ID = 2

_SHARD_SCHEMA = (
    "part int, shard int, first bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_ends array<bigint>, zeros array<bigint>, planes array<binary>, counts array<binary>"
)


@dataclass
class WaveletMatrix:
    """A sequence of ids as ordered bit-planes with rank and select."""

    length: int
    zeros: list[int]
    planes: list[bytes]
    counts: list[bytes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        zeros, planes, counts = [], [], []
        for bit in reversed(range(width)):
            ones = (ids >> bit) & 1 != 0
            packed = np.packbits(ones, bitorder="little")
            padded = np.zeros(-(-len(ids) // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
            padded[: len(packed)] = packed
            blocks = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(1)
            counts.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
            planes.append(padded.tobytes())
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[ones]])
        return cls(len(ids), zeros, planes, counts)

    def rank(self, level: int, position: int) -> int:
        """Set bits of a plane before ``position``."""
        block, rest = divmod(position, BLOCK_BITS)
        before = int.from_bytes(self.counts[level][4 * block : 4 * block + 4], "little")
        start = block * BLOCK_BITS // 8
        bits = int.from_bytes(self.planes[level][start : start + BLOCK_BITS // 8], "little")
        return before + (bits & ((1 << rest) - 1)).bit_count()

    def select(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) bit of a plane that equals ``bit``."""
        counts = np.frombuffer(self.counts[level], "<u4").astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * BLOCK_BITS - counts
        block = int(np.searchsorted(counts, nth, "right")) - 1
        start = block * BLOCK_BITS // 8
        part = np.frombuffer(self.planes[level][start : start + BLOCK_BITS // 8], np.uint8)
        found = np.flatnonzero(np.unpackbits(part, bitorder="little") == bit)
        return block * BLOCK_BITS + int(found[nth - int(counts[block])])

    def access(self, position: int) -> int:
        """The id at a position."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            ones = self.rank(level, position)
            bit = self.rank(level, position + 1) - ones
            position = zeros + ones if bit else position - ones
            found = found << 1 | bit
        return found

    def _interval(self, value: int) -> tuple[int, int]:
        low, high = 0, self.length
        if value >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            ones = self.rank(level, low), self.rank(level, high)
            if value >> (len(self.zeros) - 1 - level) & 1:
                low, high = zeros + ones[0], zeros + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, value: int) -> int:
        """How often an id occurs."""
        low, high = self._interval(value)
        return high - low

    def positions(self, value: int) -> list[int]:
        """Where an id occurs, in order."""
        found = []
        for position in range(*self._interval(value)):
            for level in reversed(range(len(self.zeros))):
                bit = value >> (len(self.zeros) - 1 - level) & 1
                position = self.select(level, bit, position - self.zeros[level] * bit)
            found.append(position)
        return sorted(found)

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        now = np.zeros(self.length, np.uint32)
        for level in reversed(range(len(self.zeros))):
            packed = np.frombuffer(self.planes[level], np.uint8)
            ones = np.unpackbits(packed, count=self.length, bitorder="little").view(bool)
            before = np.empty(self.length, np.uint32)
            before[~ones] = now[: self.zeros[level]]
            before[ones] = now[self.zeros[level] :] | np.uint32(1 << (len(self.zeros) - 1 - level))
            now = before
        return now


def write_archive(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending id order.

    Documents are sorted by ranges of their ids, so each task writes a run of neighbouring
    documents, shard by shard, and holds one shard at a time.  NULL and empty texts consist
    of the end id; NULL ids come first; repeated rows are all written, in any order among
    themselves.  Other columns are not read.
    """
    spec = tokenizer_spec(tokenizer_file)
    schema = pa.schema(
        [("part", pa.int32()), ("shard", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64())]
        + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_ends", "zeros")]
        + [(name, pa.list_(pa.binary())) for name in ("planes", "counts")]
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec)
        part = TaskContext.get().partitionId()
        done = number = held = 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts))
            ends = np.cumsum([len(p) for p in parts]).tolist()
            row = (part, number, done, held, doc_ids, ends, matrix.zeros, matrix.planes, matrix.counts)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = with_end(encoder.encode(text), end_id)
                doc_ids.append(doc_id)
                parts.append(ids)
                held += len(ids)
                if held >= shard_tokens:
                    yield close()
                    done, number, held, doc_ids, parts = done + held, number + 1, 0, [], []
        if parts:
            yield close()

    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, _SHARD_SCHEMA).write.option("compression", "zstd").parquet(folder)


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of an archive; ``first`` counts from the start of the archive."""
    shards = spark.read.parquet(folder)
    # One row per writing task: small, and independent of the number of documents.
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    joined = shards.join(F.broadcast(starts), "part")
    return joined.withColumn("first", F.col("first") + F.col("base")).drop("base")


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["counts"])


def read_documents(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Every document of an archive: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids before the document in the archive; the checksum covers
    the ids as little-endian unsigned 32-bit integers.  With ``with_ids``, also ``ids``.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                ids = _matrix(row).ids().astype("<u4", copy=False)
                ends = row["doc_ends"]
                starts = [0, *ends[:-1]]
                parts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array([row["first"] + a for a in starts], pa.int64()),
                        "n_tokens": pa.array([b - a for a, b in zip(starts, ends, strict=True)], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                    }
                    | ({"ids": pa.array(parts, pa.binary())} if with_ids else {})
                )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return _shards(spark, folder).mapInArrow(decode, schema)


def find_token(spark: SparkSession, folder: str, token_id: int) -> DataFrame:
    """Every occurrence of an id in an archive: ``doc_id`` and ``position`` in the document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                found = np.array(_matrix(row).positions(token_id), np.int64)
                ends = np.array(row["doc_ends"])
                doc = np.searchsorted(ends, found, "right")
                starts = np.concatenate([[0], ends[:-1]])
                ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found - starts[doc])], ["doc_id", "position"])

    return _shards(spark, folder).mapInArrow(find, "doc_id bigint, position bigint")


def archived_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token archive and read them back from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_folder(spark, "token-archive")
    write_archive(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_documents(spark, folder)
