"""Booking curation in steps: each run takes newly landed lines and updates what is stored.

A run types its lines, quarantines the rejected ones, and brings the stored current bookings up
to date: a booking keeps its newest event, and lines seen before are not counted again.  The
measures per route and month are then corrected by differences only.  Every booking that
changed is withdrawn with its old values and added with its new ones, so a booking that moves to
another route or month changes the measures of both, and a measure without bookings goes.

A run stores only what it changes: new states of bookings, and differences of measures.  The
current bookings are the newest states, and the measures are the sums of their differences, so
what a run writes depends on its own lines and not on how much is stored.  Of earlier states it
needs those of its own bookings.

Every table has one part per run, and the run's entry in the run log is written last.  A run
that breaks off is repeated from the parts before it; a finished run changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.modeled import ensure_layers
from tarmac.plans.bookings import (
    BOOKING_STATE_COLUMNS,
    CURRENT_COLUMNS,
    checked_lines,
    is_live,
    read_booking_lines,
    typed_events,
)
from tarmac.session import filesystem_path, run_folder
from tarmac.streaming.state import VersionedTable, read_all_batches

_ROUTE = ("year", "month", "origin", "dest")
_MEASURES = {"bookings": "bigint", "cancelled_bookings": "bigint", "passengers": "bigint", "revenue_usd": "decimal(20,2)"}
_LINE = ("landed_at", "file_name", "line_no")
_STATE = ("status", "last_event_ts", "events", *CURRENT_COLUMNS, "passengers", "newest")


def _contributions(bookings: DataFrame, sign: int) -> DataFrame:
    """What each booking adds to the measures of its route and month, or takes from them."""
    live = is_live(F.col("status"))
    values = {
        "bookings": F.when(live, 1).otherwise(0),
        "cancelled_bookings": F.when(live, 0).otherwise(1),
        "passengers": F.when(live, F.coalesce("passengers", F.lit(0))).otherwise(0),
        "revenue_usd": F.when(live & (F.col("currency") == "USD"), F.coalesce("amount", F.lit(0))).otherwise(0),
    }
    dated = bookings.where("flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL")
    return dated.select(
        F.year("flight_date").alias("year"),
        F.month("flight_date").alias("month"),
        "origin",
        "dest",
        *[(v * sign).cast(_MEASURES[name]).alias(name) for name, v in values.items()],
    )


def _summed(contributions: DataFrame) -> DataFrame:
    """Measures per route and month."""
    return contributions.groupBy(*_ROUTE).agg(*[F.sum(m).cast(kind).alias(m) for m, kind in _MEASURES.items()])


def _newest_states(states: DataFrame) -> DataFrame:
    """The last stored ``state`` of each booking."""
    return states.groupBy("booking_ref").agg(F.max_by(F.struct(*_STATE), "run").alias("state"))


@dataclass(frozen=True)
class BookingCuration:
    """Stored bookings and route measures, kept under ``root`` and updated run by run."""

    root: str

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(f"{self.root}/{name}")

    def _write(self, spark: SparkSession, name: str, rows: DataFrame, run: int) -> DataFrame:
        """Store a run's part of a table; returns it as stored."""
        return spark.read.schema(rows.schema).parquet(self._table(name).write(rows, run))

    def _earlier(self, spark: SparkSession, name: str, like: DataFrame, run: int) -> DataFrame | None:
        """The parts of a table that runs before ``run`` stored, with the columns of ``like``."""
        paths = [path for number, path in self._table(name).committed(spark) if number < run]
        return spark.read.schema(like.schema).parquet(*paths) if paths else None

    def run(self, spark: SparkSession, lines: DataFrame, run: int) -> dict[str, int]:
        """Take the lines of run number ``run``; returns what it counted.

        The counts are ``lines``, ``rejected``, ``bookings_changed`` (new, or different in any
        column) and ``kpis_changed`` (route months that are new, different or gone).
        """
        done = {number: path for number, path in self._table("runs").committed(spark)}
        if run in done:
            return spark.read.parquet(done[run]).first().asDict()

        parsed = checked_lines(lines)
        typed = typed_events(parsed, keep=(*_LINE, "line", "reason"))
        taken = Observation("lines")
        typed = typed.select("*", F.when(F.col("reason").isNull(), F.sha2("line", 256)).alias("digest")).observe(
            taken, F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected")
        )
        landed = self._write(spark, "landed", typed, run)
        events = landed.where("reason IS NULL")

        # Texts of lines are told apart by digest; those of earlier runs do not count again.
        refs = events.select("booking_ref").distinct()
        digests = events.select("booking_ref", "digest").distinct()
        seen = self._earlier(spark, "digests", digests, run)
        if seen is not None:
            # Only those of the run's own bookings are compared.
            seen = seen.join(refs, "booking_ref", "left_semi")
            digests = digests.join(seen, ["booking_ref", "digest"], "left_anti")
        digests = self._write(spark, "digests", digests, run)

        differing = Observation("bookings")
        changed = self._changed_bookings(spark, events, refs, digests, run).observe(
            differing, F.count_if("differs").alias("bookings_changed")
        )
        changed = self._write(spark, "changed", changed, run)
        result = taken.get | differing.get | {"kpis_changed": self._update_measures(spark, changed, run)}
        entry = spark.range(1, numPartitions=1).select(*[F.lit(v).cast("bigint").alias(k) for k, v in result.items()])
        self._table("runs").write(entry, run)
        return result

    def _changed_bookings(
        self, spark: SparkSession, events: DataFrame, refs: DataFrame, digests: DataFrame, run: int
    ) -> DataFrame:
        """New state of every booking that has lines in this run, beside its ``old`` state."""
        order = F.struct("event_ts", *_LINE)
        value = F.struct("event_type", "event_ts", *CURRENT_COLUMNS, "passengers")
        newest = events.groupBy("booking_ref").agg(F.max_by(value, order).alias("v"), F.max(order).alias("newest"))
        added = digests.groupBy("booking_ref").agg(F.count(F.lit(1)).alias("added"))
        fresh = newest.join(added, "booking_ref", "left").select(
            "booking_ref",
            F.col("v.event_type").alias("status"),
            F.col("v.event_ts").alias("last_event_ts"),
            F.coalesce("added", F.lit(0).cast("bigint")).alias("events"),
            *[F.col(f"v.{c}").alias(c) for c in (*CURRENT_COLUMNS, "passengers")],
            "newest",
        )
        none = F.lit(None).cast(fresh.select(F.struct(*_STATE)).schema[0].dataType)
        first = fresh.select("*", none.alias("old"), F.lit(True).alias("differs"), F.lit(run).alias("run"))
        stored = self._earlier(spark, "changed", first, run)
        if stored is None:
            changed = first
        else:
            old = _newest_states(stored.join(refs, "booking_ref", "left_semi")).withColumnRenamed("state", "old")
            both = fresh.select("booking_ref", F.struct(*_STATE).alias("new")).join(old, "booking_ref", "left")
            later = F.when(F.col("old.newest") > F.col("new.newest"), F.col("old")).otherwise(F.col("new"))
            events_now = F.coalesce("old.events", F.lit(0)) + F.col("new.events")
            state = both.select("booking_ref", "old", later.alias("now"), events_now.alias("events"))
            columns = [F.col("events") if n == "events" else F.col(f"now.{n}").alias(n) for n in _STATE]
            visible = BOOKING_STATE_COLUMNS[1:]
            same = F.struct(*visible).eqNullSafe(F.struct(*[F.col(f"old.{n}").alias(n) for n in visible]))
            differs = (F.col("old").isNull() | ~same).alias("differs")
            changed = state.select("booking_ref", *columns, "old").select("*", differs, F.lit(run).alias("run"))
        return changed

    def _update_measures(self, spark: SparkSession, changed: DataFrame, run: int) -> int:
        """Store by how much the changed bookings change the measures; returns how many change."""
        gone = changed.where("old IS NOT NULL").select("old.*")
        change = _summed(_contributions(changed, 1).unionByName(_contributions(gone, -1)))
        counted = Observation("measures")
        change = change.where(" OR ".join(f"{m} <> 0" for m in _MEASURES)).observe(counted, F.count(F.lit(1)).alias("changed"))
        self._table("measure_changes").write(change, run)
        return counted.get["changed"]

    def bookings(self, spark: SparkSession) -> DataFrame:
        """The current bookings after the last run."""
        newest = _newest_states(read_all_batches(spark, self._table("changed")))
        return newest.select("booking_ref", "state.*").select(*BOOKING_STATE_COLUMNS)

    def measures(self, spark: SparkSession) -> DataFrame:
        """The measures per route and month after the last run."""
        # Each booking of a route month counts as live or cancelled, so none is left when both are 0.
        changes = read_all_batches(spark, self._table("measure_changes"))
        return _summed(changes).where("bookings <> 0 OR cancelled_bookings <> 0")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Every rejected line with the first check it fails."""
        return read_all_batches(spark, self._table("landed")).where("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line"
        )

    def publish(self, spark: SparkSession) -> None:
        """Serve the tables after the last run under their layers' names."""
        ensure_layers(spark)
        last = self._table("runs").latest(spark)
        for name, rows, served in (
            ("bookings", self.bookings, "conformed.bookings"),
            ("measures", self.measures, "modeled.route_month_bookings"),
        ):
            table = self._table(name)
            if last and last[0] not in dict(table.committed(spark)):
                table.write(rows(spark), last[0])
            table.publish(spark, served)


def landing_month() -> F.Column:
    """First day of the UTC month in which a line landed."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("landed_at").cast("timestamp_ntz"))
    return F.trunc(utc, "month")


def curate_by_month(spark: SparkSession, lines: DataFrame, curation: BookingCuration) -> DataFrame:
    """Run the curation once for each month with landed lines, in order; one row per run.

    Months are numbered from year 0, so a month that was run before is known again.  Lines are
    first dealt to one folder per month, so each run reads its own lines only.
    """
    landed = f"{run_folder(spark, 'landed-months')}/lines"
    lines.withColumn("landed_month", landing_month()).write.partitionBy("landed_month").parquet(landed)
    fs, folders = filesystem_path(spark, f"{landed}/landed_month=*")
    rows = []
    for path in sorted(status.getPath().toString() for status in fs.globStatus(folders)):
        month = date.fromisoformat(path.rpartition("=")[2])
        found = curation.run(spark, spark.read.schema(lines.schema).parquet(path), 12 * month.year + month.month)
        rows.append((month, found["lines"], found["rejected"], found["bookings_changed"], found["kpis_changed"]))
    curation.publish(spark)
    schema = "landed_month date, lines bigint, rejected bigint, bookings_changed bigint, kpis_changed bigint"
    return spark.createDataFrame(rows, schema)


def curation_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking curation month by month: what each month's lines changed in the stored tables."""
    return curate_by_month(spark, read_booking_lines(spark, tables_dir), BookingCuration(run_folder(spark, "monthly-curation")))
