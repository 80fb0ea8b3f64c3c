"""Groups of near-duplicate documents by word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
0.75 or more.  Candidates come from a multi-index Hamming join over MinHash signatures; each
link is then confirmed on the full shingle sets.

A signature has ``CHUNKS`` chunks of ``CHUNK_SYMBOLS`` 16-bit symbols, one symbol for each of
as many MinHash functions.  Every chunk is entered in an index once for each symbol that may
differ, with that symbol left out.  If two signatures differ in at most ``2 * CHUNKS - 1``
symbols, some chunk differs in one symbol at most, and so the index brings the two documents
together.  Documents that differ in more symbols mostly meet as well: at a similarity of 0.75
about one pair in a million is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import BATCH_ROWS, SENT_ROWS
from tarmac.llm.components import connected_components
from tarmac.llm.hashing import is_marked, mark_values, mix, shingle_sets
from tarmac.session import materialize, setting

#: Similarity of linked documents, as a fraction of whole numbers to compare exactly.
SIMILARITY = (75, 100)
CHUNKS = 14
CHUNK_SYMBOLS = 5
#: Documents of one block when the members of a candidate group are compared.
BLOCK_DOCUMENTS = 1000

_SYMBOLS = CHUNKS * CHUNK_SYMBOLS
_SEEDS = mix(np.arange(1, _SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    out = np.empty(_SYMBOLS, np.uint64)
    for i, seed in enumerate(_SEEDS):
        out[i] = mix_low(shingles * seed).min()
    return (out >> np.uint64(24)).astype("<u2")


def mix_low(x: np.ndarray) -> np.ndarray:
    """Carry the high bits of products into the low ones before a minimum is taken."""
    return x ^ (x >> np.uint64(32))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            if len(shingles):
                # Two sums over the set identify it: equal sets, equal sums.
                sets.append(f"{int(mix(shingles).sum()):016x}{int(mix(shingles ^ _SEEDS[0]).sum()):016x}")
                signatures.append(_signature(shingles).tobytes())
            else:
                sets.append(None)
                signatures.append(None)
        arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.string()), pa.array(signatures, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "same", "signature"])


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.arange(CHUNK_SYMBOLS)
    kept = np.array([places[places != out] for out in places])
    tags = mix(np.arange(CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64)).reshape(CHUNKS, CHUNK_SYMBOLS)
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u2").astype(np.uint64)
        symbols = symbols.reshape(-1, CHUNKS, 1, CHUNK_SYMBOLS)
        keys = np.zeros((len(symbols), CHUNKS, CHUNK_SYMBOLS), np.uint64)
        for i in range(CHUNK_SYMBOLS - 1):
            keys = keys << np.uint64(16) | symbols[..., 0, kept[:, i]]
        keys = mix(keys ^ tags).view(np.int64).reshape(-1)
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), _SYMBOLS)))
        yield pa.RecordBatch.from_arrays([pa.array(keys), ids], ["key", "doc_id"])


def _similar(common: int | np.ndarray, total: int | np.ndarray) -> bool | np.ndarray:
    """Whether sets with so many common elements, and sizes of that sum, are linked."""
    return SIMILARITY[1] * common >= SIMILARITY[0] * (total - common)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirm candidate pairs on their full sets."""
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("a_set").to_pylist(), batch.column("b_set").to_pylist(), strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(bool(_similar(common, len(a) + len(b))))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])


def _compare_blocks(members: pd.DataFrame) -> pd.DataFrame:
    """All links between documents of two blocks that are in different components."""
    members = members.drop_duplicates("doc_id").reset_index(drop=True)
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    sizes = np.array([len(s) for s in sets])
    components = members["component"].to_numpy()
    ids = members["doc_id"].to_numpy()
    owners = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    owners = owners[order]
    _, first, counts = np.unique(hashes[order], return_index=True, return_counts=True)
    ranks = np.empty(len(hashes), np.int64)
    ranks[order] = np.repeat(np.arange(len(first)), counts)
    ends = np.cumsum(sizes)
    most = pd.Series(components).mode()[0]
    links: list[tuple[int, int]] = []
    for i in np.flatnonzero(components != most):
        own = ranks[ends[i] - sizes[i] : ends[i]]
        own = own[counts[own] > 1]
        spans, starts = counts[own], first[own]
        at = np.repeat(starts - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        common = np.bincount(owners[at], minlength=len(sets))
        found = np.flatnonzero(_similar(common, sizes + sizes[i]) & (components != components[i]))
        links += [(ids[i], ids[j]) for j in found]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document, one row per input row.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest id
    reachable by links, itself included) and ``kept``, true for that smallest document.
    Words are runs without ASCII white space, with A-Z in lower case.  A text of one to four
    words is one shingle; an empty or NULL text has none and is linked with nothing.

    Rows that repeat an id are each grouped by their own text.  Rows with a NULL id are linked
    only with equal texts.  Other columns are not read.

    Work on large groups stays divided.  Documents with equal sets are represented by the
    smallest id.  Documents that share an index key are first compared with the smallest of
    them only.  Where that leaves several components, the documents around it are compared
    with each other in blocks, and only confirmed links leave a block.
    """
    kept = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    # Texts and shingle sets are long, so Python tasks get few rows at a time.
    with setting(spark, SENT_ROWS, BATCH_ROWS):
        return _grouped(spark, kept)


def _grouped(spark: SparkSession, kept: DataFrame) -> DataFrame:
    """:func:`near_duplicates` of rows with ``doc_id`` and ``text``."""
    described = materialize(
        spark, kept.mapInArrow(_describe, "doc_id bigint, n_shingles bigint, same string, signature binary"), "signatures"
    )
    classes = described.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("class_id"))
    single = (
        described.where("same is not null and doc_id is not null")
        .join(classes, "same")
        .where("doc_id = class_id")
        .select("doc_id", "signature")
    )
    keys = materialize(spark, single.mapInArrow(_index_keys, "key bigint, doc_id bigint"), "index")
    pivots = keys.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    pairs = keys.join(pivots, "key").where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    pairs = materialize(spark, pairs.distinct(), "pairs")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_marked(wanted, batch.column(2).to_numpy().view(np.uint64))))
            sets = [s.tobytes() for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    # Only documents in pairs need their sets.  A bit table picks them without shuffling any text;
    # the few others that it lets pass find no partner in the joins below.
    hashed = F.xxhash64("doc_id").alias("hash")
    wanted = mark_values(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).select(hashed), "hash")
    sets = kept.where("doc_id is not null").select("doc_id", "text", hashed)
    sets = sets.mapInArrow(shingles, "doc_id bigint, shingles binary")
    sets = materialize(spark, sets, "shingles")
    full = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    compared = materialize(spark, full.mapInArrow(_compare, "a bigint, b bigint, linked boolean"), "compared")
    links = compared.where("linked").select("a", "b")
    components = connected_components(spark, links)

    more = _links_between(compared, components, sets)
    links = materialize(spark, more, "more-links").union(components.toDF("a", "b"))
    components = connected_components(spark, links)

    labels = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        "same", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        described.join(labels, "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _links_between(compared: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents around the same pivot that are still in different components."""
    around = compared.select(F.col("a").alias("pivot"), F.col("b").alias("doc_id"))
    labelled = around.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "pivot", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    groups = (
        labelled.groupBy("pivot")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
        .where("low < high")
        .select("pivot", F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    blocks = (
        labelled.join(groups, "pivot")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "component")
    )
    return blocks.join(sets, "doc_id").groupBy("pivot", "i", "j").applyInPandas(_compare_blocks, "a bigint, b bigint")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
