"""Measures built on current bookings and members agree with plain-Python computations."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import plain_rules as ref
from oracle import duck, normalized
from tarmac.plans import bookings, flight_stats

FOLDERS = ["sf0.01", "odd"]


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


def _current(sf_dir):
    """booking_ref -> (event tuple, chosen line)."""
    best = {}
    for f, n, t, line in duck(sf_dir).execute("SELECT file_name, line_no, landed_at, line FROM booking_json").fetchall():
        if ref.reject_reason(line) is not None:
            continue
        ev = ref.booking_event(line)
        key = (ev[2], _naive(t), f, n)
        if ev[0] not in best or key > best[ev[0]][0]:
            best[ev[0]] = (key, ev, line)
    return {b: (ev, line) for b, (_, ev, line) in best.items()}


def _live(status):
    return (status or "") != "cancelled"


@pytest.mark.parametrize("folder", FOLDERS)
def test_passengers(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    want = []
    for b, (_, line) in _current(sf_dir).items():
        pax = json.loads(line).get("passengers")
        if not isinstance(pax, list):
            continue
        for i, p in enumerate(pax, start=1):
            p = p if isinstance(p, dict) else {}

            def tx(k):
                v = p.get(k)
                return None if v is None or isinstance(v, (dict, list)) else str(v).strip(" ")

            want.append((b, i, tx("first"), tx("last"), None if tx("type") is None else tx("type").upper()))
    assert normalized(bookings.booking_passengers(spark, sf_dir).collect()) == normalized(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_kpis(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    groups = defaultdict(lambda: [0, 0, 0, Decimal("0.00")])
    for ev, _ in _current(sf_dir).values():
        fdate, origin, dest = ev[6], ev[7], ev[8]
        if fdate is None or origin is None or dest is None:
            continue
        g = groups[(fdate.year, fdate.month, origin, dest)]
        if _live(ev[1]):
            g[0] += 1
            g[2] += ev[12] or 0
            if ev[10] == "USD" and ev[9] is not None:
                g[3] += ev[9]
        else:
            g[1] += 1
    want = [(*k, *v) for k, v in groups.items()]
    assert normalized(bookings.model_kpis(spark, sf_dir).collect()) == normalized(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flight_match(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    flights = defaultdict(set)
    for row in duck(sf_dir).execute("SELECT DISTINCT * FROM ontime_reporting").fetchall():
        # columns: fl_date 5, op_carrier 8, op_carrier_fl_num 10, origin 14, dest 23, arr_delay 42, cancelled 47
        flights[(row[8], row[10], row[5], row[14], row[23])].add(row)
    want = []
    for b, (ev, _) in _current(sf_dir).items():
        if not _live(ev[1]):
            continue
        rows = flights.get((ev[4], ev[5], ev[6], ev[7], ev[8]), set())
        one = next(iter(rows)) if len(rows) == 1 else None
        want.append((
            b, len(rows),
            None if one is None or one[42] is None else int(one[42]),
            None if one is None or one[47] is None else int(one[47]),
        ))
    assert normalized(bookings.booking_flight_match(spark, sf_dir).collect()) == normalized(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_lines_and_profile(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    lines = duck(sf_dir).execute("SELECT landed_at, line FROM booking_json").fetchall()
    late = defaultdict(lambda: [0, 0, None])
    kinds = Counter()
    for landed, line in lines:
        obj = ref.parse_object(line)
        if obj is not None:
            for field in bookings.PROFILE_FIELDS:
                cur = obj
                for part in field.split("."):
                    cur = cur.get(part, ref) if isinstance(cur, dict) else ref
                kind = ("missing" if cur is ref else "null" if cur is None else "boolean" if isinstance(cur, bool)
                        else "string" if isinstance(cur, str) else "object" if isinstance(cur, dict)
                        else "array" if isinstance(cur, list) else "number")
                kinds[(field, kind)] += 1
        if ref.reject_reason(line) is not None:
            continue
        landed = _naive(landed)
        lag = (landed - ref.instant(json.loads(line)["event_ts"])).total_seconds()
        g = late[landed.date()]
        g[0] += 1
        g[1] += lag > 86400
        g[2] = lag / 3600 if g[2] is None else max(g[2], lag / 3600)
    want = [(d, *v) for d, v in late.items()]
    assert normalized(bookings.late_booking_lines(spark, sf_dir).collect()) == normalized(want)
    want_kinds = [(f, k, n) for (f, k), n in kinds.items()]
    assert normalized(bookings.booking_field_profile(spark, sf_dir).collect()) == normalized(want_kinds)


def test_approximate_measures_within_bounds(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    con = duck(sf_dir)
    delays = defaultdict(list)
    for carrier, delay in con.execute(
        "SELECT op_carrier, arr_delay FROM ontime_reporting WHERE arr_delay IS NOT NULL"
    ).fetchall():
        delays[carrier].append(delay)
    for row in flight_stats.delay_percentiles_approx(spark, sf_dir).collect():
        values = sorted(delays[row["op_carrier"]])
        n = len(values)
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
    exact = {(c, y): n for c, y, n in con.execute(
        "SELECT op_carrier, year, COUNT(DISTINCT tail_num) FROM ontime_reporting WHERE tail_num IS NOT NULL GROUP BY ALL"
    ).fetchall()}
    got = {(r["op_carrier"], r["year"]): r["tails"] for r in flight_stats.distinct_tails_approx(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
