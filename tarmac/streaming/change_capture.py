"""Change capture between successive listings of a stage, keeping the previous listing.

Each run receives the stage's current listing (path and modification time of every file of
interest) and compares it with the listing stored by the previous run: paths only in the
new listing are ``added``, paths only in the old one ``deleted``, paths in both with a
different modification time ``modified``.  The run appends its changes to a change log and
stores its listing for the next run.  Both are versioned per run and the listing is written
last, so a run interrupted midway is simply run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.streaming.state import VersionedTable


@dataclass(frozen=True)
class ChangeCapture:
    root: str

    @property
    def listings(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/listing")

    @property
    def changes(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/changes")

    def run(self, spark: SparkSession, listing: DataFrame, run: int, listing_at: int) -> None:
        """Compare ``listing`` (``path``, ``last_modified``) with the previous run's listing.

        ``listing_at`` is the listing's instant in epoch seconds.
        """
        current = listing.select("path", "last_modified")
        previous = self.listings.read(spark, before=run)
        at = F.timestamp_seconds(F.lit(listing_at))
        if previous is None:
            found = current.select(at.alias("listing_at"), "path", F.lit("added").alias("action"), "last_modified")
        else:
            old = previous.select("path", F.col("last_modified").alias("previous_modified"))
            both = current.join(old, "path", "full_outer")
            action = (
                F.when(F.col("previous_modified").isNull(), "added")
                .when(F.col("last_modified").isNull(), "deleted")
                .when(F.col("last_modified") != F.col("previous_modified"), "modified")
            )
            found = both.select(at.alias("listing_at"), "path", action.alias("action"), "last_modified").where(
                F.col("action").isNotNull()
            )
        self.changes.write(found, run)
        self.listings.write(current, run)

    def all_changes(self, spark: SparkSession) -> DataFrame | None:
        """Every change found by the runs whose listing was stored."""
        done = {b for b, _ in self.listings.committed(spark)}
        paths = [p for b, p in self.changes.committed(spark) if b in done]
        return spark.read.parquet(*paths) if paths else None
