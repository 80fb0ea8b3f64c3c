"""Packing of tokenized documents into training sequences of fixed length.

Each task packs its share of the pieces by best fit with a fixed number of open sequences:
a piece goes to the fullest open sequence that still has room, and when too many are open,
the fullest is closed.  Memory therefore does not depend on the number of documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import in_small_batches
from tarmac.llm.tokens import tokenizer_spec, with_end, word_encoder

SEQUENCE_TOKENS = 1024
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 1024
END_ID = 2


class BestFit:
    """Online best fit over a fixed number of open bins.

    Open bins are kept by their free space; bit ``f`` of ``levels`` is set while a bin with
    ``f`` free places is open, so the fullest bin with room is found by one bit operation.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self.capacity, self.open_bins = capacity, open_bins
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.levels = self.opened = self.count = 0

    def _take(self, levels: int) -> tuple[int, int]:
        space = (levels & -levels).bit_length() - 1
        bins = self.free[space]
        found = bins.pop()
        if not bins:
            self.levels &= ~(1 << space)
        return found, space

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a piece and its offset there."""
        if fitting := self.levels >> length << length:
            place, space = self._take(fitting)
        else:
            place, space = self.opened, self.capacity
            self.opened += 1
            self.count += 1
        if left := space - length:
            self.free[left].append(place)
            self.levels |= 1 << left
            if self.count > self.open_bins:
                self._take(self.levels)
                self.count -= 1
        else:
            self.count -= 1
        return place, self.capacity - space


def _cuts(total: int, length: int) -> Iterable[tuple[int, int]]:
    """(start, end) of the pieces of a document; only the first may be shorter."""
    first = (total - 1) % length + 1
    yield 0, first
    for start in range(first, total, length):
        yield start, start + length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    open_sequences: int = OPEN_SEQUENCES,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign every document to training sequences of at most ``length`` tokens.

    A document is its token ids followed by ``end_id``.  Longer ones are cut into pieces of
    ``length`` tokens, of which only the first may be shorter.  Returns one row per piece:
    ``doc_id, piece, start`` (ids of the document before the piece), ``length, ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    in the sequence; with ``with_ids``, also those ``ids`` as binary.

    NULL and empty texts consist of the end id.  Repeated rows and NULL ids are packed like
    any other; other columns are not read.  Only pieces are shuffled, in even shares.
    """
    spec = tokenizer_spec(tokenizer_file)
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec)
        for batch in in_small_batches(batches):
            rows, values = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = with_end(encoder.encode(text), end_id)
                for piece, (start, end) in enumerate(_cuts(len(ids), length)):
                    own = ids[start:end].tobytes()
                    rows.append(row)
                    values.append((piece, start, end - start, zlib.crc32(own), own))
            columns = list(zip(*values, strict=True)) or [()] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)][: 4 + with_ids]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *arrays], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(length, open_sequences)
        base = TaskContext.get().partitionId() << 33
        for batch in batches:
            places = [bins.place(n) for n in batch.column("length").to_pylist()]
            sequences = pa.array([base + place for place, _ in places], pa.int64())
            offsets = pa.array([offset for _, offset in places], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sequences, offsets], [*names, "sequence_id", "offset"])

    cut = docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pieces, schema)
    # A fixed order by hash makes a repeated task pack alike, and mixes long and short pieces.
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    shares = cut.hint("rebalance").sortWithinPartitions(order, "doc_id", "piece")
    return shares.mapInArrow(pack, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
