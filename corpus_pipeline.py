"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` stores the result of
every stage in the shared work folder before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.decontamination import without_items
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.packing import pack_documents
from tarmac.llm.repeated_lines import remove_repeated_lines
from tarmac.llm.toxicity import fit_examples, without_toxic
from tarmac.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not like those labelled toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return without_toxic(docs, fit_examples(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; those left without text go."""
    stripped = remove_repeated_lines(docs)
    left = stripped.where("n_removed = 0 or trim(text) <> ''")
    return left.drop("n_lines", "n_removed").selectExpr(
        *["cast(char_length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns]
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    kept = near_duplicates(spark, docs).where("kept").select("doc_id")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, dealt to training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name)
    return docs
