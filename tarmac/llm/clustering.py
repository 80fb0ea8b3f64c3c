"""k-means over vectors stored in the order of a space-filling curve.

Vectors are sorted along a Hilbert curve, so neighbours in space mostly come to lie in the same
block.  Each block keeps a zone map: the smallest and largest value of every component.  The
distances from a centroid to the nearest and to the farthest point of that box bound its
distances to all vectors of the block, which leaves a few candidate centroids per block; only
these are compared with the vectors.  All arithmetic is on whole numbers and exact, so results
do not depend on how the vectors are divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import materialize

#: Vectors in a block, and bits of each component that place a vector on the curve.
BLOCK_VECTORS, CURVE_BITS = 128, 4
#: Components are scaled by this factor and rounded down to whole numbers.
SCALE = 1024
#: Components from this size on are not handled: their squared distances may exceed 64 bits.
MAX_COMPONENT = float(1 << 17)
#: Whole numbers up to this size have exact dot products in floating point, for up to 64 components.
_EXACT = 1 << 22


def hilbert_keys(levels: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on a Hilbert curve, as rows of bytes that sort alike.

    ``levels`` has one row per point and whole numbers of ``bits`` bits.
    """
    x = levels.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # turn and mirror each cell so that neighbours join up
        low = (1 << bit) - 1
        for axis in x:
            flip = axis >> bit & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    planes = [x >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that may be nearest to some vector in the box between ``low`` and ``high``."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    nearest, farthest = (outside**2).sum(axis=1), (across**2).sum(axis=1)
    return np.flatnonzero(nearest <= farthest.min())


def assign(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (the smaller number on ties) and its squared distance."""
    near = candidates(low, high, centroids)
    chosen = centroids[near]
    if max(np.abs(low).max(), np.abs(high).max(), np.abs(chosen).max()) <= _EXACT:
        x, c = vectors.astype(np.float64), chosen.astype(np.float64)
        distances = (x**2).sum(axis=1)[:, None] - 2 * x @ c.T + (c**2).sum(axis=1)
    else:
        distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in chosen], axis=1)
    best = distances.argmin(axis=1)
    return near[best], distances[np.arange(len(best)), best].astype(np.int64)


def _valid(vector: Column, dimensions: int) -> Column:
    inside = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < MAX_COMPONENT, F.lit(False)))
    return (F.size(vector) == dimensions) & inside


def build_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of neighbouring vectors: ``ids``, ``low`` and ``high`` corners, and the ``vectors``.

    ``vectors`` has columns ``vec_id`` and ``vector`` (whole numbers).
    """
    span = vectors.agg(F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    low, width = span["low"] or 0, (span["high"] or 0) - (span["low"] or 0) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            keys = hilbert_keys(((data - low) << CURVE_BITS) // width)
            columns = [batch.column(0), pa.array([k.tobytes() for k in keys], pa.binary())]
            columns.append(pa.array([v.tobytes() for v in data], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "place", "vector"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                joined = b"".join(part.column(1).to_pylist())
                data = np.frombuffer(joined, np.int64).reshape(-1, dimensions)
                row = {"ids": part.column(0).to_pylist(), "low": data.min(axis=0), "high": data.max(axis=0), "vectors": joined}
                yield pa.RecordBatch.from_pylist([row], schema)

    numbers = pa.list_(pa.int64())
    schema = pa.schema([("ids", numbers), ("low", numbers), ("high", numbers), ("vectors", pa.binary())])
    placed = vectors.select("vec_id", "vector").mapInArrow(place, "vec_id bigint, place binary, vector binary")
    # The id splits a vector that very many rows share.
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    fields = "ids array<bigint>, low array<bigint>, high array<bigint>, vectors binary"
    return ordered.select("vec_id", "vector").mapInArrow(block, fields)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block: ids, vectors, nearest centroids and squared distances."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, low, high, data = (column[row] for column in batch.columns)
            vectors = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, centroids.shape[1])
            corners = (np.array(c.values.to_numpy()) for c in (low, high))
            yield ids.values, vectors, *assign(vectors, *corners, centroids)


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per cluster that has vectors: their number, summed squared distances, and component sums."""
    count, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, inertia, sums = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros((count, dimensions), np.int64)
        for _, vectors, nearest, distances in _assigned(batches, centroids):
            np.add.at(sizes, nearest, 1)
            np.add.at(inertia, nearest, distances)
            for cluster in np.unique(nearest):
                sums[cluster] += vectors[nearest == cluster].sum(axis=0)
        values = np.column_stack([sizes, inertia, sums])
        clusters, places = np.indices(values.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (clusters, places, values)], ["cluster", "place", "value"])

    partial = blocks.mapInArrow(add, "cluster bigint, place bigint, value bigint")
    found = np.zeros((count, dimensions + 2), object)  # one number per cluster and component
    for cluster, place, value in partial.groupBy("cluster", "place").agg(F.sum("value")).collect():
        found[cluster, place] = value
    return {c: (size, inertia, sums) for c, (size, inertia, *sums) in enumerate(found.tolist()) if size}


def cluster_vectors(
    spark: SparkSession, table: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: str = "3",
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The cluster of every vector, one row per kept row.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the final centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``, the final centroid's components.

    Components are multiplied by ``SCALE`` and rounded down.  The first centroids are the
    vectors whose ids hash lowest with ``seed``.  Each round moves every centroid to the mean of
    its vectors, rounded down; one without vectors stays.  Ties go to the smaller cluster.

    Vectors that are NULL, of another length, or that hold NULL, non-finite or huge components
    (see ``MAX_COMPONENT``) are left out.  Repeated rows and NULL ids count like others.  With
    fewer vectors than clusters there are fewer clusters; without any, no rows.
    """
    values = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE))
    kept = table.where(_valid(F.col(vector_column), dimensions)).select(
        F.col(id_column).cast("bigint").alias("vec_id"), values.alias("vector")
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return _described(kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), {}, np.zeros((1, 0)))
    centroids = np.array([r["vector"] for r in first], np.int64)
    blocks = materialize(spark, build_blocks(kept, dimensions), "vector-blocks")
    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, (size, _, sums) in _totals(blocks, centroids).items():
            moved[cluster] = [s // size for s in sums]
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distances in _assigned(batches, centroids):
            columns = [ids, pa.array(nearest.astype(np.int32)), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    labelled = blocks.mapInArrow(label, "vec_id bigint, cluster int, distance bigint")
    return _described(labelled, {c: t[1] for c, t in _totals(blocks, centroids).items()}, centroids)


def _described(labelled: DataFrame, inertia: dict[int, int], centroids: np.ndarray) -> DataFrame:
    """Add what is known of each cluster; there are few, so it travels in the plan."""
    own = F.array(*[F.lit(inertia.get(c, 0)).cast("bigint") for c in range(len(centroids))])
    texts = F.array(*[F.lit(",".join(map(str, c.tolist()))) for c in centroids])
    return labelled.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(own, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.split(F.get(texts, F.col("cluster")), ",").cast("array<bigint>").alias("centroid"),
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    found = cluster_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
