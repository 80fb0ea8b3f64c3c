"""Curation jobs agree with plain-Python statements of their rules, on clean and odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import plain_rules as ref
from oracle import duck, normalized
from tarmac.plans import bookings

FOLDERS = ["sf0.01", "odd"]


def _member_lines(sf_dir):
    return duck(sf_dir).execute(
        "SELECT file_name, line_no, landed_at, line FROM member_csv WHERE line_no <> 1 AND trim(line) <> ''"
    ).fetchall()


def _booking_lines(sf_dir):
    return duck(sf_dir).execute("SELECT file_name, line_no, landed_at, line FROM booking_json").fetchall()


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_json_and_rejects(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    lines = _booking_lines(sf_dir)
    want_raw = [(f, n, _naive(t), line, ref.parse_object(line) is not None) for f, n, t, line in lines]
    assert normalized(bookings.ingest_json(spark, sf_dir).collect()) == normalized(want_raw)
    want_rej = [(f, n, ref.reject_reason(line), line) for f, n, _, line in lines if ref.reject_reason(line)]
    assert normalized(bookings.conform_nulls(spark, sf_dir).collect()) == normalized(want_rej)


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_types(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    texts = {line for _, _, _, line in _booking_lines(sf_dir) if ref.reject_reason(line) is None}
    want = [ref.booking_event(t) for t in texts]
    got = [tuple(r) for r in bookings.conform_types(spark, sf_dir).collect()]
    assert normalized(got) == normalized(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_keys(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    best, texts = {}, {}
    for f, n, t, line in _booking_lines(sf_dir):
        if ref.reject_reason(line) is not None:
            continue
        ev = ref.booking_event(line)
        key = (ev[2], _naive(t), f, n)
        texts.setdefault(ev[0], set()).add(line)
        if ev[0] not in best or key > best[ev[0]][0]:
            best[ev[0]] = (key, ev)
    want = [
        (b, ev[1], ev[2], len(texts[b]), ev[3], ev[4], ev[5], ev[6], ev[7], ev[8], ev[9], ev[10])
        for b, (_, ev) in best.items()
    ]
    got = [tuple(r) for r in bookings.conform_keys(spark, sf_dir).collect()]
    assert normalized(got) == normalized(want)
