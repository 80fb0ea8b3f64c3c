"""Every library job by name, each a function ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import (
    arrival_risk,
    bookings,
    claim_forms,
    claim_ledger,
    documents,
    flight_stats,
    flights,
    members,
    rebooking,
)
from tarmac.streaming import monthly_curation

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        flights.table_scan,
        flights.unload_month,
        flights.unload_backfill,
        flights.unload_all_months,
        flights.unload_requests,
        flights.partition_path_label,
        flights.stage_list,
        flights.csv_unload,
        flights.count_rows,
        flights.external_table_flat,
        flights.external_table_coarse,
        flights.external_table_fine,
        flights.reconcile_counts,
        flights.month_slice_flat,
        flights.month_slice_coarse,
        flights.month_slice_fine,
        flights.pruning_report,
        flights.month_count_avg,
        flights.file_path_column,
        flights.lake_source_reconcile,
        flights.lake_hot_origin_share,
        flights.market_view,
        flights.market_snapshot,
        flights.market_materialized_avg,
        flights.grouped_avg_delay,
        flights.layered_tables,
        flight_stats.route_month_delay,
        flight_stats.carrier_on_time_rate,
        flight_stats.cancellation_rate_by_origin,
        flight_stats.source_duplicate_report,
        flight_stats.delay_percentiles_approx,
        flight_stats.distinct_tails_approx,
        flight_stats.top_cancel_origins,
        flight_stats.calendar_consistency_check,
        flight_stats.carrier_activity_check,
        flight_stats.delay_causes_by_carrier,
        arrival_risk.late_arrival_risk,
        rebooking.rebooking_after_cancellation,
        members.csv_file_format,
        members.csv_null_tokens,
        members.csv_ragged_rows,
        members.try_cast_int,
        members.try_cast_date,
        members.member_upsert,
        members.model_dimension,
        members.member_history,
        members.member_tier_counts,
        bookings.ingest_json,
        bookings.conform_types,
        bookings.conform_nulls,
        bookings.conform_keys,
        bookings.booking_passengers,
        bookings.model_kpis,
        bookings.booking_flight_match,
        bookings.member_booking_activity,
        bookings.bookings_by_member_tier,
        bookings.late_booking_lines,
        bookings.booking_field_profile,
        monthly_curation.curation_by_month,
        documents.directory_table,
        documents.stage_change_stream,
        documents.pdf_extract_text,
        documents.documents_enriched,
        documents.claims_per_route,
        claim_forms.claim_form_fields,
        claim_ledger.claim_payouts_per_route,
        claim_ledger.unclaimed_disruptions,
    )
}
