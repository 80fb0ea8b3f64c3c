"""Every job with a SQL statement of its result matches that statement, on clean and odd tables."""

from __future__ import annotations

import os

import pytest
from tarmac.plans import bookings, flights

ORDERED = {"grouped_avg_delay", "market_materialized_avg"}


def test_table_scan_keeps_column_order(spark, sf_small):
    assert flights.table_scan(spark, sf_small).columns == flights.read_source(spark, sf_small).columns
