"""Exact token counts of documents and of every prefix of them.

A document's prefix table answers how many tokens its first ``n`` characters take and how
much of it fits a token budget, without encoding it again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tokens import prefix_counter, tokenizer_spec

#: Documents longer than this do not fit the training context.
CONTEXT_TOKENS = 2048


def token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    budgets: Sequence[int] = (CONTEXT_TOKENS,),
    keep_prefixes: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Bytes, tokens and the longest fitting prefix of each document, one row per input row.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``fit_<budget>`` for each
    budget: the number of characters in the longest prefix of at most that many tokens.
    With ``keep_prefixes``, ``prefix_tokens`` holds the token counts of all prefixes as
    little-endian 32-bit integers, from the empty prefix to the whole text.

    The tokenizer is a word-end BPE vocabulary of the tokenizers library.  NULL and empty
    texts have no tokens.  Repeated rows and NULL ids stay as they are; other columns are
    not read.  No rows move between tasks.
    """
    spec = tokenizer_spec(tokenizer_file)
    budgets = tuple(budgets)
    names = ["doc_id", "n_bytes", "n_tokens", *[f"fit_{b}" for b in budgets]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(spec)
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            tables = []
            for text in batch.column(1).to_pylist():
                prefixes = counter.prefixes(text)
                fits = [int(np.flatnonzero(prefixes <= b)[-1]) for b in budgets]
                row = (len((text or "").encode()), int(prefixes[-1]), *fits)
                for column, value in zip(columns[1:], row, strict=True):
                    column.append(value)
                if keep_prefixes:
                    tables.append(prefixes.astype("<i4").tobytes())
            arrays = [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[1:]]]
            if keep_prefixes:
                arrays.append(pa.array(tables, pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, names + ["prefix_tokens"] * keep_prefixes)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:])
    schema += ", prefix_tokens binary" * keep_prefixes
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds the training context."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counts = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        F.col(f"fit_{CONTEXT_TOKENS}").alias("chars_within_limit"),
    )
