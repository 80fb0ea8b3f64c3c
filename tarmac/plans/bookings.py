"""Booking events: land JSON lines raw, conform them, keep the current state per booking.

``booking_json`` holds landed lines (file name, 1-based line number, landing time, text).
Lines are parsed into Spark's VARIANT type, so every field is read with its JSON type
intact and no schema has to be inferred up front.  Malformed lines are kept in the raw
layer and quarantined with a reason, never dropped silently.

A booking's current state is its event with the latest ``event_ts``; ties go to the later
landing, then the greater file name, then the greater line number.  Picking it is one
``max_by`` aggregation keyed by the normalized booking reference, which Spark combines
partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.modeled import store
from tarmac.plans.flight_stats import row_digest
from tarmac.session import materialize

LINE_KEYS = ("file_name", "line_no")

# Paths whose JSON kind the field profile reports, in the order they are listed.
PROFILE_FIELDS = (
    "booking_ref",
    "event_type",
    "event_ts",
    "customer_id",
    "flight",
    "flight.carrier",
    "flight.number",
    "flight.date",
    "flight.origin",
    "flight.dest",
    "fare",
    "fare.amount",
    "fare.currency",
    "channel",
    "passengers",
    "notes",
)

_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def read_booking_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/booking_json.parquet")


def parse_object(line: Column) -> Column:
    """VARIANT of the line when the whole line is one JSON object, else NULL.

    The line is wrapped in brackets before parsing, so trailing text after a complete
    object makes the parse fail instead of being ignored.  For use on one column once;
    :func:`with_object` parses a DataFrame's lines exactly once per row.
    """
    return _object_of(F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))))


def _object_of(wrapped: Column) -> Column:
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    first = F.get(items, 0)
    is_object = F.try_variant_get(first, "$", "map<string,variant>").isNotNull()
    return F.when((F.array_size(items) == 1) & is_object, first)


def with_object(df: DataFrame, line: str = "line", name: str = "v") -> DataFrame:
    """``df`` plus ``name``: the parsed object of column ``line`` (NULL unless one object).

    The parse sits in a generator, so filters on fields of the object cannot be pushed
    below it and each line is parsed once, however many fields are read from it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit("]")))
    parsed = df.select("*", F.explode(F.array(wrapped)).alias("__wrapped"))
    return parsed.select(*[F.col(c) for c in df.columns], _object_of(F.col("__wrapped")).alias(name))


def _get(v: str, path: str, kind: str) -> Column:
    return F.try_variant_get(F.col(v), f"$.{path}", kind)


def _kind(v: Column) -> Column:
    """JSON kind of a VARIANT value; 'missing' for SQL NULL (absent key or non-object parent)."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), "missing")
        .when(F.is_variant_null(v), "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def raw_lines(lines: DataFrame) -> DataFrame:
    """Every landed line unchanged, with ``is_object`` telling whether it is one JSON object.

    The lines may have been read by :func:`typed_lines` before.
    """
    if "reason" in lines.columns:
        return lines.select(*LINE_KEYS, "landed_at", "line", (~F.col("reason").eqNullSafe("malformed")).alias("is_object"))
    parsed = with_object(lines.select(*LINE_KEYS, "landed_at", "line"))
    return parsed.select(*LINE_KEYS, "landed_at", "line", F.col("v").isNotNull().alias("is_object"))


def ingest_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw booking lines as received, marking which parse as one JSON object.

    They are stored in the raw layer as ``raw.booking_lines``.
    """
    return store(spark, raw_lines(read_booking_lines(spark, sf_dir)), "raw.booking_lines")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed object ``v`` and the first failing check (NULL when valid)."""
    parsed = with_object(lines)
    ref = F.trim(_get("v", "booking_ref", "string"))
    ref_is_text = F.schema_of_variant(F.try_variant_get(F.col("v"), "$.booking_ref", "variant")) == "STRING"
    ts = _get("v", "event_ts", "string")
    ts_is_text = F.schema_of_variant(F.try_variant_get(F.col("v"), "$.event_ts", "variant")) == "STRING"
    reason = (
        F.when(F.col("v").isNull(), "malformed")
        .when(~F.coalesce(ref_is_text & (ref != ""), F.lit(False)), "missing_key")
        .when(~F.coalesce(ts_is_text & ts.rlike(_ISO_INSTANT) & F.try_to_timestamp(ts).isNotNull(), F.lit(False)),
              "bad_timestamp")
    )
    # The reason is produced by a generator so a filter on it runs on the computed value
    # instead of being rewritten into (and repeating) the checks.
    return parsed.select("*", F.explode(F.array(reason)).alias("reason"))


def conform_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantined booking lines, each with the first check it fails.

    They are stored in the conformed layer as ``conformed.booking_rejects``.
    """
    return store(spark, rejected_lines(read_booking_lines(spark, sf_dir)), "conformed.booking_rejects")


_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = (*_INTEGER_KINDS, "DOUBLE", "FLOAT")


def _fields(v: str) -> list[Column]:
    """Each field the events need, read once from the object ``v``.

    Values whose JSON type matters stay VARIANT together with their kind; the rest are
    read as text.  Keeping these as separate columns lets the typed columns reuse them
    instead of navigating the object again for every test.
    """

    def text(path: str) -> Column:
        return F.try_variant_get(F.col(v), f"$.{path}", "string")

    def value(path: str) -> Column:
        return F.try_variant_get(F.col(v), f"$.{path}", "variant")

    return [
        text("booking_ref").alias("_ref"),
        text("event_type").alias("_type"),
        text("event_ts").alias("_ts"),
        value("customer_id").alias("_cid"),
        text("flight.carrier").alias("_carrier"),
        F.try_variant_get(F.col(v), "$.flight.number", "int").alias("_number"),
        text("flight.date").alias("_date"),
        text("flight.origin").alias("_origin"),
        text("flight.dest").alias("_dest"),
        value("fare.amount").alias("_amount"),
        text("fare.currency").alias("_currency"),
        text("channel").alias("_channel"),
        F.array_size(F.try_variant_get(F.col(v), "$.passengers", "array<variant>")).alias("_pax"),
    ]


def _kinds() -> list[Column]:
    return [
        F.schema_of_variant(F.col("_cid")).alias("_cid_kind"),
        F.try_variant_get(F.col("_cid"), "$", "string").alias("_cid_text"),
        F.schema_of_variant(F.col("_amount")).alias("_amount_kind"),
        F.trim(F.try_variant_get(F.col("_amount"), "$", "string")).alias("_amount_text"),
    ]


def _typed() -> list[Column]:
    kind, cid = F.col("_cid_kind"), F.col("_cid_text")
    whole = F.when(
        kind.isin(*_INTEGER_KINDS)
        | (kind.startswith("DECIMAL") & cid.rlike(r"^-?[0-9]+$"))
        | ((kind == "STRING") & cid.rlike("^[0-9]+$")),
        cid.try_cast("decimal(38,0)"),
    )
    akind, atext = F.col("_amount_kind"), F.col("_amount_text")
    amount = F.when(
        akind.isin(*_NUMBER_KINDS)
        | akind.startswith("DECIMAL")
        | ((akind == "STRING") & atext.rlike(r"^[+-]?[0-9]+([.][0-9]+)?$")),
        atext.try_cast("decimal(10,2)"),
    )
    currency = F.upper(F.trim("_currency"))
    channel = F.lower(F.trim("_channel"))
    date = F.col("_date")
    return [
        F.upper(F.trim("_ref")).alias("booking_ref"),
        F.lower(F.trim("_type")).alias("event_type"),
        F.try_to_timestamp(F.col("_ts")).alias("event_ts"),
        F.when(whole > 0, whole.try_cast("bigint")).alias("customer_id"),
        F.upper(F.trim("_carrier")).alias("carrier"),
        F.col("_number").alias("flight_number"),
        F.when(date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date, "yyyy-MM-dd")).alias("flight_date"),
        F.upper(F.trim("_origin")).alias("origin"),
        F.upper(F.trim("_dest")).alias("dest"),
        F.when(amount >= 0, amount).alias("amount"),
        F.when(currency != "", currency).alias("currency"),
        F.when(channel != "", channel).alias("channel"),
        F.col("_pax").alias("passengers"),
    ]


EVENT_COLUMNS = (
    "booking_ref",
    "event_type",
    "event_ts",
    "customer_id",
    "carrier",
    "flight_number",
    "flight_date",
    "origin",
    "dest",
    "amount",
    "currency",
    "channel",
    "passengers",
)


def typed_events(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, standardized event columns of the parsed objects in column ``v``."""
    fields = parsed.select(*keep, F.inline(F.array(F.struct(*_fields("v")))))
    kinds = fields.select("*", *_kinds())
    return kinds.select(*keep, *_typed())


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with the first check it fails in ``reason``, or its typed event.

    Stored once, it serves all tables made from the same lines, which are then parsed only once.
    ``digest`` tells texts apart without shuffling them.
    """
    typed = typed_events(checked_lines(lines), keep=(*LINE_KEYS, "landed_at", "line", "reason"))
    return typed.withColumn("digest", F.unhex(F.sha2("line", 256)))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are no events, each with the first check it fails."""
    checked = lines if "reason" in lines.columns else checked_lines(lines)
    return checked.where(F.col("reason").isNotNull()).select(*LINE_KEYS, "reason", "line")


def valid_events(lines: DataFrame) -> DataFrame:
    """Every landing of a valid line, typed; keeps landing columns and the line text."""
    if "reason" in lines.columns:
        return lines.where(F.col("reason").isNull()).drop("reason")
    checked = checked_lines(lines).where(F.col("reason").isNull())
    return typed_events(checked, keep=(*LINE_KEYS, "landed_at", "line"))


def booking_events(lines: DataFrame) -> DataFrame:
    """One typed event per distinct valid line text.

    The lines may have been read by :func:`typed_lines` before.
    """
    if "reason" in lines.columns:
        return valid_events(lines).select(*EVENT_COLUMNS, "digest").dropDuplicates(["digest"]).drop("digest")
    valid = checked_lines(lines.dropDuplicates(["line"])).where(F.col("reason").isNull())
    return typed_events(valid)


def conform_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, standardized booking events, one per distinct valid line."""
    return booking_events(read_booking_lines(spark, sf_dir))


CURRENT_COLUMNS = (
    "customer_id",
    "carrier",
    "flight_number",
    "flight_date",
    "origin",
    "dest",
    "amount",
    "currency",
)


BOOKING_STATE_COLUMNS = ("booking_ref", "status", "last_event_ts", "events", *CURRENT_COLUMNS)


def current_bookings(lines: DataFrame) -> DataFrame:
    """One row per booking: the state after its latest event, and its distinct event count.

    Besides the current-state columns the result keeps the chosen event's ``passengers``
    count and its ``line`` text, and ``booked_at``, the time of the booking's earliest event.  Equal texts carry equal content, so choosing among all
    landings gives the same event as choosing among distinct texts with their latest
    landing.  Distinct texts are counted by their SHA-256 digest, so long lines are not
    shuffled for the count.

    The lines may have been read by :func:`typed_lines` before.  Without their texts the result
    has no ``line``.
    """
    events = valid_events(lines)
    digest = F.col("digest") if "digest" in events.columns else F.sha2("line", 256)
    text = [c for c in ("line",) if c in events.columns]
    order = F.struct("event_ts", "landed_at", "file_name", "line_no")
    chosen = F.struct("event_type", "event_ts", *CURRENT_COLUMNS, "passengers", *text)
    per_ref = events.groupBy("booking_ref").agg(
        F.max_by(chosen, order).alias("c"),
        F.count_distinct(digest).alias("events"),
        F.min("event_ts").alias("booked_at"),
    )
    return per_ref.select(
        "booking_ref",
        F.col("c.event_type").alias("status"),
        F.col("c.event_ts").alias("last_event_ts"),
        "events",
        *[F.col(f"c.{c}").alias(c) for c in CURRENT_COLUMNS],
        F.col("c.passengers").alias("passengers"),
        *[F.col(f"c.{c}").alias(c) for c in text],
        "booked_at",
    )


def conform_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One current row per booking reference (case and surrounding spaces ignored)."""
    return current_bookings(read_booking_lines(spark, sf_dir)).select(*BOOKING_STATE_COLUMNS)


def is_live(status: Column) -> Column:
    """Bookings that are not cancelled (a missing status counts as live)."""
    return F.coalesce(status, F.lit("")) != "cancelled"


def booking_passengers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per passenger of each current booking, from the chosen event's array."""
    current = current_bookings(read_booking_lines(spark, sf_dir))
    people = with_object(current.select("booking_ref", "line")).select(
        "booking_ref", F.expr("try_variant_get(v, '$.passengers', 'array<variant>')").alias("pax")
    )
    exploded = people.select("booking_ref", F.posexplode("pax").alias("pos", "p"))
    return exploded.select(
        "booking_ref",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.trim(F.try_variant_get(F.col("p"), "$.first", "string")).alias("first_name"),
        F.trim(F.try_variant_get(F.col("p"), "$.last", "string")).alias("last_name"),
        F.upper(F.trim(F.try_variant_get(F.col("p"), "$.type", "string"))).alias("pax_type"),
    )


def route_month_bookings(current: DataFrame) -> DataFrame:
    """Live bookings, cancellations, passengers and US-dollar revenue per route and month."""
    dated = current.where(F.col("flight_date").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    live = is_live(F.col("status"))
    revenue = F.sum(F.when(live & (F.col("currency") == "USD"), F.col("amount")))
    return dated.groupBy(
        F.year("flight_date").alias("year"), F.month("flight_date").alias("month"), "origin", "dest"
    ).agg(
        F.count(F.when(live, 1)).alias("bookings"),
        F.count(F.when(~live, 1)).alias("cancelled_bookings"),
        F.sum(F.when(live, F.coalesce(F.col("passengers"), F.lit(0)))).cast("bigint").alias("passengers_sum"),
        F.coalesce(revenue, F.lit(0)).cast("decimal(20,2)").alias("revenue_usd"),
    ).select(
        "year",
        "month",
        "origin",
        "dest",
        "bookings",
        "cancelled_bookings",
        F.coalesce("passengers_sum", F.lit(0).cast("bigint")).alias("passengers"),
        "revenue_usd",
    )


def model_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly booking measures per route from the current bookings.

    They are stored in the modeled layer as ``modeled.route_month_bookings``.
    """
    current = current_bookings(read_booking_lines(spark, sf_dir))
    return store(spark, route_month_bookings(current), "modeled.route_month_bookings")


FLIGHT_KEYS = ("carrier", "flight_number", "flight_date", "origin", "dest")


def flight_matches(current: DataFrame, flights: DataFrame) -> DataFrame:
    """Per live booking: distinct matching flight rows, and the match's delay and cancellation.

    Flights are first reduced to the rows whose keys some booking names, then distinct rows are
    counted per flight key by row digest, so the join back to bookings carries one row per
    flight key.  Only keys, digest and the two results are shuffled, not whole flight rows.
    """
    live = current.where(is_live(F.col("status"))).select("booking_ref", *FLIGHT_KEYS)
    keyed = flights.select(
        F.col("op_carrier").alias("carrier"),
        F.col("op_carrier_fl_num").alias("flight_number"),
        F.col("fl_date").alias("flight_date"),
        "origin",
        "dest",
        "arr_delay",
        "cancelled",
        F.unhex(row_digest(flights)).alias("digest"),
    )
    # Keys are distinct, so the join repeats no flight.  Spark would move a semi join below the
    # digest, where it needs the whole rows.
    wanted = live.select(*FLIGHT_KEYS).distinct()
    matched = keyed.join(wanted, list(FLIGHT_KEYS))
    # Exact repeats count once: distinct rows are counted by digest.
    per_flight = matched.groupBy(*FLIGHT_KEYS).agg(
        F.count_distinct("digest").alias("flight_rows"),
        F.min("arr_delay").alias("arr_delay"),
        F.min("cancelled").alias("cancelled"),
    )
    joined = live.join(per_flight, list(FLIGHT_KEYS), "left")
    single = F.col("flight_rows") == 1
    return joined.select(
        "booking_ref",
        F.coalesce("flight_rows", F.lit(0).cast("bigint")).alias("flight_rows"),
        F.when(single, F.col("arr_delay").cast("int")).alias("arr_delay"),
        F.when(single, F.col("cancelled").cast("int")).alias("cancelled"),
    )


def booking_flight_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each live booking matched to its operated flight record.

    The current bookings feed both the flight filter and the final join, so they are
    computed once and stored.
    """
    current = materialize(spark, current_bookings(read_booking_lines(spark, sf_dir)), "current-bookings")
    flights = spark.read.parquet(f"{sf_dir.rstrip('/')}/ontime_reporting.parquet")
    return flight_matches(current, flights)


def member_activity(members: DataFrame, current: DataFrame) -> DataFrame:
    """Per current member: live bookings and the latest event time of all its bookings."""
    per_customer = current.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.when(is_live(F.col("status")), 1)).alias("bookings"),
        F.max("last_event_ts").alias("last_activity"),
    )
    joined = members.join(per_customer, members["member_id"] == per_customer["customer_id"], "left")
    return joined.select(
        "member_id",
        "tier",
        F.coalesce("bookings", F.lit(0).cast("bigint")).alias("bookings"),
        "last_activity",
    )


def member_booking_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per current loyalty member: live bookings and latest booking activity."""
    from tarmac.plans.members import read_current_members

    current = current_bookings(read_booking_lines(spark, sf_dir))
    return member_activity(read_current_members(spark, sf_dir), current)


def _utc(instant: Column) -> Column:
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


def tier_when_booked(current: DataFrame, periods: DataFrame) -> DataFrame:
    """Live bookings and US-dollar revenue per UTC month of booking and the tier held then.

    A booking belongs to the one period of its customer that covers ``booked_at``; without one,
    or with a period without tier, its tier is NULL.  Periods are spread over the months that
    they touch, and bookings meet them by member and month.  So a customer with very many
    bookings or periods is dealt to many tasks, and no booking is counted twice.
    """
    live = current.where(is_live(F.col("status"))).select(
        "booking_ref", "customer_id", "amount", "currency", "booked_at", F.trunc(_utc(F.col("booked_at")), "month").alias("month")
    )
    live = materialize(current.sparkSession, live, "live-bookings")
    last = live.agg(F.max("month")).first()[0]
    end = F.coalesce(F.trunc(_utc(F.col("valid_to")), "month"), F.lit(last))
    begin = F.trunc(_utc(F.col("valid_from")), "month")
    months = F.when(begin <= end, F.sequence(begin, end, F.expr("interval 1 month")))
    held = periods.select("member_id", "valid_from", "valid_to", F.col("tier").alias("held"), F.explode(months).alias("held_month"))
    covers = (
        (F.col("customer_id") == F.col("member_id"))
        & (F.col("month") == F.col("held_month"))
        & (F.col("valid_from") <= F.col("booked_at"))
        & (F.col("valid_to").isNull() | (F.col("booked_at") < F.col("valid_to")))
    )
    revenue = F.sum(F.when(F.col("currency") == "USD", F.col("amount")))
    return (
        live.join(held, covers, "left")
        .groupBy(F.year("month").alias("year"), F.month("month").alias("month"), F.col("held").alias("tier"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.coalesce(revenue, F.lit(0)).cast("decimal(20,2)").alias("revenue_usd"),
        )
    )


def bookings_by_member_tier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly bookings and revenue by the tier the customer held when booking, not today's."""
    from tarmac.plans.members import member_periods, member_records, read_member_lines

    periods = member_periods(member_records(read_member_lines(spark, sf_dir)))
    return tier_when_booked(current_bookings(read_booking_lines(spark, sf_dir)), periods)


def late_booking_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC landing day: valid lines, lines landing over a day late, and the largest lag."""
    events = valid_events(read_booking_lines(spark, sf_dir))
    lag_seconds = (F.unix_micros("landed_at") - F.unix_micros("event_ts")) / 1e6
    landed_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("landed_at").cast("timestamp_ntz"))
    return events.groupBy(F.to_date(landed_utc).alias("landed_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag_seconds > 86400, 1)).alias("late_lines"),
        F.max(lag_seconds / 3600.0).alias("max_lag_hours"),
    )


def booking_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines per (field, JSON kind) over booking lines that parse as one object."""
    parsed = with_object(read_booking_lines(spark, sf_dir).select("line")).where(F.col("v").isNotNull())
    kinds = F.array(
        *[
            F.struct(F.lit(f).alias("field"), _kind(F.try_variant_get(F.col("v"), f"$.{f}", "variant")).alias("kind"))
            for f in PROFILE_FIELDS
        ]
    )
    return (
        parsed.select(F.explode(kinds).alias("k"))
        .groupBy("k.field", "k.kind")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# Statements of the booking jobs' results in plain SQL over ``booking_json`` ---------------

_ISO_INSTANT_SQL = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})"


def _js(path: str) -> str:
    return f"json_extract_string(j, '$.{path}')"


def _jt(path: str) -> str:
    return f"json_type(j, '$.{path}')"


BOOKING_LINES_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, landed_at, line,
         COALESCE(json_valid(line), FALSE) AND COALESCE(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', FALSE)
           AS is_object
  FROM booking_json
), checked AS (
  SELECT *, CASE WHEN is_object THEN line END AS j FROM lines
), reasons AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN NOT COALESCE({_jt('booking_ref')} = 'VARCHAR' AND trim({_js('booking_ref')}) <> '', FALSE)
           THEN 'missing_key'
         WHEN NOT COALESCE({_jt('event_ts')} = 'VARCHAR'
                           AND regexp_full_match({_js('event_ts')}, '{_ISO_INSTANT_SQL}')
                           AND TRY_CAST({_js('event_ts')} AS TIMESTAMPTZ) IS NOT NULL, FALSE)
           THEN 'bad_timestamp'
    END AS reason
  FROM checked
), events AS (
  SELECT file_name, line_no, landed_at, line,
    upper(trim({_js('booking_ref')})) AS booking_ref,
    lower(trim({_js('event_type')})) AS event_type,
    TRY_CAST({_js('event_ts')} AS TIMESTAMPTZ) AS event_ts,
    CASE WHEN ({_jt('customer_id')} IN ('UBIGINT', 'BIGINT')
               OR ({_jt('customer_id')} = 'VARCHAR' AND regexp_full_match({_js('customer_id')}, '[0-9]+')))
              AND TRY_CAST({_js('customer_id')} AS DECIMAL(38,0)) > 0
         THEN TRY_CAST(TRY_CAST({_js('customer_id')} AS DECIMAL(38,0)) AS BIGINT) END AS customer_id,
    upper(trim({_js('flight.carrier')})) AS carrier,
    TRY_CAST({_js('flight.number')} AS INTEGER) AS flight_number,
    CASE WHEN regexp_full_match({_js('flight.date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST({_js('flight.date')} AS DATE) END AS flight_date,
    upper(trim({_js('flight.origin')})) AS origin,
    upper(trim({_js('flight.dest')})) AS dest,
    CASE WHEN ({_jt('fare.amount')} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               OR ({_jt('fare.amount')} = 'VARCHAR'
                   AND regexp_full_match(trim({_js('fare.amount')}), '[+-]?[0-9]+([.][0-9]+)?')))
              AND TRY_CAST(trim({_js('fare.amount')}) AS DECIMAL(10,2)) >= 0
         THEN TRY_CAST(trim({_js('fare.amount')}) AS DECIMAL(10,2)) END AS amount,
    nullif(upper(trim({_js('fare.currency')})), '') AS currency,
    nullif(lower(trim({_js('channel')})), '') AS channel,
    CASE WHEN {_jt('passengers')} = 'ARRAY' THEN CAST(json_array_length(j, '$.passengers') AS INTEGER) END
      AS passengers
  FROM reasons WHERE reason IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY booking_ref
                               ORDER BY event_ts DESC, landed_at DESC, file_name DESC, line_no DESC) AS pick,
         COUNT(DISTINCT line) OVER (PARTITION BY booking_ref) AS events
  FROM events
), current_bookings AS (
  SELECT booking_ref, event_type AS status, event_ts AS last_event_ts, events, customer_id, carrier,
         flight_number, flight_date, origin, dest, amount, currency, passengers, line
  FROM ranked WHERE pick = 1
)
"""

INGEST_JSON_SQL = BOOKING_LINES_SQL + "SELECT file_name, line_no, landed_at, line, is_object FROM lines"

CONFORM_NULLS_SQL = BOOKING_LINES_SQL + (
    "SELECT file_name, line_no, reason, line FROM reasons WHERE reason IS NOT NULL"
)

CONFORM_TYPES_SQL = BOOKING_LINES_SQL + f"""
SELECT DISTINCT ON (line) {", ".join(EVENT_COLUMNS)} FROM events
"""

CONFORM_KEYS_SQL = BOOKING_LINES_SQL + (
    "SELECT booking_ref, status, last_event_ts, events, customer_id, carrier, flight_number, flight_date, "
    "origin, dest, amount, currency FROM current_bookings"
)

LATE_BOOKING_LINES_SQL = BOOKING_LINES_SQL + """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(event_ts) > 86400000000) AS late_lines,
       MAX((epoch_us(landed_at) - epoch_us(event_ts)) / 3600000000.0) AS max_lag_hours
FROM events GROUP BY 1
"""

MODEL_KPIS_SQL = BOOKING_LINES_SQL + """
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month, origin, dest,
       COUNT(*) FILTER (WHERE COALESCE(status, '') <> 'cancelled') AS bookings,
       COUNT(*) FILTER (WHERE COALESCE(status, '') = 'cancelled') AS cancelled_bookings,
       CAST(COALESCE(SUM(COALESCE(passengers, 0)) FILTER (WHERE COALESCE(status, '') <> 'cancelled'), 0) AS BIGINT)
         AS passengers,
       CAST(COALESCE(SUM(amount) FILTER (WHERE COALESCE(status, '') <> 'cancelled' AND currency = 'USD'), 0)
            AS DECIMAL(20,2)) AS revenue_usd
FROM current_bookings
WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

BOOKING_FIELD_PROFILE_SQL = BOOKING_LINES_SQL + " UNION ALL ".join(
    f"""SELECT '{field}' AS field,
       CASE json_type(j, '$.{field}') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            ELSE CASE WHEN json_type(j, '$.{field}') IS NULL THEN 'missing' ELSE 'number' END END AS kind,
       COUNT(*) AS lines
FROM checked WHERE is_object GROUP BY 1, 2"""
    for field in PROFILE_FIELDS
)

BOOKING_PASSENGERS_SQL = BOOKING_LINES_SQL + """
SELECT b.booking_ref, CAST(i + 1 AS INTEGER) AS position,
       trim(json_extract_string(b.line, '$.passengers[' || i || '].first')) AS first_name,
       trim(json_extract_string(b.line, '$.passengers[' || i || '].last')) AS last_name,
       upper(trim(json_extract_string(b.line, '$.passengers[' || i || '].type'))) AS pax_type
FROM current_bookings b, range(0, COALESCE(b.passengers, 0)) r(i)
"""

BOOKING_FLIGHT_MATCH_SQL = BOOKING_LINES_SQL + """
, flights AS (
  SELECT op_carrier, op_carrier_fl_num, fl_date, origin, dest, COUNT(*) AS flight_rows,
         MIN(arr_delay) AS arr_delay, MIN(cancelled) AS cancelled
  FROM (SELECT DISTINCT * FROM ontime_reporting)
  GROUP BY op_carrier, op_carrier_fl_num, fl_date, origin, dest
)
SELECT b.booking_ref, COALESCE(f.flight_rows, 0) AS flight_rows,
       CASE WHEN f.flight_rows = 1 THEN CAST(f.arr_delay AS INTEGER) END AS arr_delay,
       CASE WHEN f.flight_rows = 1 THEN CAST(f.cancelled AS INTEGER) END AS cancelled
FROM current_bookings b
LEFT JOIN flights f ON f.op_carrier = b.carrier AND f.op_carrier_fl_num = b.flight_number
  AND f.fl_date = b.flight_date AND f.origin = b.origin AND f.dest = b.dest
WHERE COALESCE(b.status, '') <> 'cancelled'
"""


def _bookings_by_member_tier_sql() -> str:
    from tarmac.plans.members import current_members_ctes

    return BOOKING_LINES_SQL + ", " + current_members_ctes() + """
, booked AS (SELECT booking_ref, MIN(event_ts) AS booked_at FROM events GROUP BY booking_ref)
SELECT CAST(year(timezone('UTC', k.booked_at)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', k.booked_at)) AS INTEGER) AS month, p.tier, COUNT(*) AS bookings,
       CAST(COALESCE(SUM(b.amount) FILTER (WHERE b.currency = 'USD'), 0) AS DECIMAL(20,2)) AS revenue_usd
FROM current_bookings b JOIN booked k USING (booking_ref)
LEFT JOIN periods p ON p.member_id = b.customer_id AND p.valid_from <= k.booked_at
  AND (p.valid_to IS NULL OR k.booked_at < p.valid_to)
WHERE COALESCE(b.status, '') <> 'cancelled'
GROUP BY 1, 2, 3
"""


BOOKINGS_BY_MEMBER_TIER_SQL = _bookings_by_member_tier_sql()


def _member_booking_activity_sql() -> str:
    from tarmac.plans.members import current_members_ctes

    return BOOKING_LINES_SQL + ", " + current_members_ctes() + """
, per_customer AS (
  SELECT customer_id, COUNT(*) FILTER (WHERE COALESCE(status, '') <> 'cancelled') AS bookings,
         MAX(last_event_ts) AS last_activity
  FROM current_bookings WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT m.member_id, m.tier, COALESCE(p.bookings, 0) AS bookings, p.last_activity
FROM current_members m LEFT JOIN per_customer p ON p.customer_id = m.member_id
"""


MEMBER_BOOKING_ACTIVITY_SQL = _member_booking_activity_sql()
