"""Benchmark items inside documents, by MinHash containment.

An item counts as contained when 0.75 or more of its distinct five-word shingles occur in the
document.  Items are partitioned by the size of their shingle sets.  Each partition looks for
the smallest hashes of its items, as many as guarantee a hit: an item of ``n`` shingles can
miss at most a quarter of them, so one more than that cannot all be absent.  Documents that
hit are then checked against the whole set of the item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.hashing import shingle_sets

#: Share of an item's shingles that makes it contained, in whole numbers to compare exactly.
CONTAINMENT = (75, 100)
#: Shingles of the items that are searched for in one pass over the documents.
PASS_SHINGLES = 2_000_000
_FILTER_BITS = 20


class ItemIndex:
    """Sketches of benchmark items, partitioned by size, for lookup from a document."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]]) -> None:
        self.items = items
        partitions = defaultdict(list)
        for number, (_, shingles) in enumerate(items):
            partitions[len(shingles).bit_length()].append(number)
        hashes, numbers = [], []
        for members in partitions.values():
            largest = max(len(items[n][1]) for n in members)
            needed = -(-CONTAINMENT[0] * largest // CONTAINMENT[1])
            for n in members:
                sketch = items[n][1][: largest - needed + 1]
                hashes.append(sketch)
                numbers.append(np.full(len(sketch), n))
        every = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.numbers = np.concatenate(numbers)[order] if numbers else np.empty(0, np.int64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def contained(self, shingles: np.ndarray) -> list[tuple[int | None, float]]:
        """Items in a document with these (sorted) shingles, and the share of each found."""
        near = shingles[self.filter[shingles >> np.uint64(64 - _FILTER_BITS)]]
        low, high = (np.searchsorted(self.hashes, near, side) for side in ("left", "right"))
        found = []
        for number in sorted({int(n) for a, b in zip(low, high, strict=True) for n in self.numbers[a:b]}):
            item_id, own = self.items[number]
            at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
            common = int((shingles[at] == own).sum())
            if CONTAINMENT[1] * common >= CONTAINMENT[0] * len(own):
                found.append((item_id, common / len(own)))
        return found


def _passes(items: DataFrame, id_column: str, text_column: str) -> Iterator[ItemIndex]:
    """Indexes of all items, each of bounded size."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["item_id", "shingles"])

    rows = items.select(F.col(id_column).cast("bigint"), F.col(text_column)).mapInArrow(
        shingle, "item_id bigint, shingles binary"
    )
    block: list[tuple[int | None, np.ndarray]] = []
    held = 0
    for row in rows.where("length(shingles) > 0").toLocalIterator():
        own = np.frombuffer(bytes(row.shingles), np.uint64)
        if block and held + len(own) > PASS_SHINGLES:
            yield ItemIndex(block)
            block, held = [], 0
        block.append((row.item_id, own))
        held += len(own)
    yield ItemIndex(block)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Benchmark items in documents: one row ``doc_id, item_id, containment`` for each.

    Whole texts are searched, in as many passes as the items need; no rows are shuffled.
    Texts of fewer than five words are one shingle, so such an item is found only in a
    document that consists of it.  NULL and empty texts contain nothing and are contained in
    nothing.  Repeated documents or items give repeated rows.  Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def search(index: ItemIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (row, item_id, share)
                    for row, shingles in enumerate(shingle_sets(batch.column(1)))
                    if len(shingles)
                    for item_id, share in index.contained(shingles)
                ]
                rows, item_ids, shares = zip(*found, strict=True) if found else ((), (), ())
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                arrays = [ids, pa.array(item_ids, pa.int64()), pa.array(shares, pa.float64())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "containment"])

        return texts.mapInArrow(find, f"doc_id {kind}, item_id bigint, containment double")

    first, *rest = [search(index) for index in _passes(items, item_id_column, item_text_column)]
    for more in rest:
        first = first.union(more)
    return first


def without_items(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    at = docs.columns.index(text_column)

    def drop(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = shingle_sets(batch.column(at))
                yield batch.filter(pa.array([not len(s) or not index.contained(s) for s in sets], pa.bool_()))

        return docs.mapInArrow(clean, docs.schema)

    for index in _passes(items, "item_id", "text"):
        docs = drop(docs, index)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(docs, items)
