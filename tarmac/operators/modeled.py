"""Layers, published views, snapshots and stored aggregates.

Layers are catalog databases (``raw``, ``conformed``, ``modeled``); datasets are read and
published by layer-qualified name.  A view is a stored query that follows its inputs.  A
snapshot is a table written once from a query and replaced on request.  A stored aggregate
keeps per-group sums and non-null counts (never averages), is served through a view that
divides them, and changes only when refreshed: each refresh writes a new version and then
repoints the table, so readers never see a half-written state.  Incremental updates per
arriving batch are in :mod:`tarmac.streaming.lake_average`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import workspace

LAYERS = ("raw", "conformed", "modeled")


def ensure_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
    """Create the layer databases when missing, stored under the shared workspace."""
    root = workspace(spark)
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/catalog/{layer}.db'")


def publish_parquet(spark: SparkSession, qualified_name: str, location: str) -> None:
    """Serve the Parquet files at ``location`` under a name, without copying them.

    The name is a view that is replaced in one step, so readers always find it.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS SELECT * FROM parquet.`{location}`")


def publish_view(spark: SparkSession, qualified_name: str, select_sql: str) -> DataFrame:
    """Create or replace a persistent view; return it read by name."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {select_sql}")
    return spark.table(qualified_name)


def write_version(spark: SparkSession, df: DataFrame, qualified_name: str) -> str:
    """Write ``df`` as a new Parquet version and point ``qualified_name`` at it.

    Earlier versions stay where they are, so DataFrames already reading them keep working.
    """
    location = f"{workspace(spark)}/tables/{qualified_name.replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    publish_parquet(spark, qualified_name, location)
    return location


def store(spark: SparkSession, df: DataFrame, qualified_name: str) -> DataFrame:
    """Store rows as a new version of a layer's table; return them read by that name."""
    ensure_layers(spark)
    return snapshot(spark, df, qualified_name)


def snapshot(spark: SparkSession, source: DataFrame, qualified_name: str) -> DataFrame:
    """Store ``source``'s rows as a replaceable table; later input changes do not reach it."""
    write_version(spark, source, qualified_name)
    return spark.table(qualified_name)


@dataclass(frozen=True)
class StoredAverage:
    """Mean of ``measure`` per ``keys``, stored as (keys, n, sum) and served by name.

    The state table ``<name>_state`` holds each group's non-null count and sum under
    ``count_col`` and ``sum_col``; the view ``name`` returns the keys and ``sum / count`` as
    ``avg_col``, ordered by the keys.
    """

    name: str
    keys: tuple[str, ...]
    measure: str
    count_col: str
    sum_col: str
    avg_col: str

    @property
    def state_table(self) -> str:
        return f"{self.name}_state"

    def partials(self, rows: DataFrame) -> DataFrame:
        """Per-group count and sum of non-null measures; combinable by addition."""
        m = F.col(self.measure)
        return rows.where(m.isNotNull()).groupBy(*self.keys).agg(
            F.count(m).alias(self.count_col), F.sum(m).cast("bigint").alias(self.sum_col)
        )

    def refresh(self, spark: SparkSession, source: DataFrame) -> DataFrame:
        """Recompute from ``source`` and publish a new version; return the served view."""
        write_version(spark, self.partials(source), self.state_table)
        return self.publish_view(spark)

    def publish_view(self, spark: SparkSession) -> DataFrame:
        keys = ", ".join(self.keys)
        return publish_view(
            spark,
            self.name,
            f"SELECT {keys}, CAST({self.sum_col} AS DOUBLE) / {self.count_col} AS {self.avg_col} "
            f"FROM {self.state_table} ORDER BY {keys}",
        )

    def state(self, spark: SparkSession) -> DataFrame:
        keys = ", ".join(self.keys)
        return spark.sql(
            f"SELECT {keys}, {self.count_col}, {self.sum_col}, "
            f"CAST({self.sum_col} AS DOUBLE) / {self.count_col} AS {self.avg_col} FROM {self.state_table}"
        )
