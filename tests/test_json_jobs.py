"""The JSONL jobs against a brute-force reading of the same lines with Python's json module."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import duckdb
import pytest

from meterflow.plans import jobs


def _time(v):
    if not isinstance(v, str):
        return None
    try:
        d = datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    return d.astimezone(timezone.utc).replace(tzinfo=None) if d.tzinfo else d


def _text(obj, key):
    v = obj.get(key)
    return v if v is None or isinstance(v, str) else str(v)


def _expected_lines(folder):
    rows = duckdb.sql(
        f"SELECT ingestion_hour, source_file, line_no, line FROM '{folder}/reading_lines.parquet'"
    ).fetchall()
    out = {}
    for hour, name, no, line in rows:
        body = line.strip()
        if not body:
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out[(name, no)] = (None, None, None, None, None, hour, "malformed")
            continue
        vol = obj.get("usage_gallons")
        vol = float(vol) if isinstance(vol, (int, float)) and not isinstance(vol, bool) else None
        out[(name, no)] = (
            _text(obj, "meter_id"), _text(obj, "customer_id"), _time(obj.get("recording_time")),
            vol, _text(obj, "record_id"), hour, "ok",
        )
    return out


def _same(a, b):
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
               for x, y in zip(a, b))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_json_file_ingest_matches_python_json(spark, folder):
    expected = _expected_lines(folder)
    got = {
        (r.source_file, r.line_no): tuple(r[2:])
        for r in jobs.json_file_ingest(spark, folder).collect()
    }
    assert set(got) == set(expected)
    assert all(_same(got[k], expected[k]) for k in expected)


def test_json_billing_run_matches_brute_force(spark, folder):
    best = {}
    for meter, customer, t, vol, rid, hour, status in _expected_lines(folder).values():
        if status != "ok" or None in (rid, customer, t, vol) or not math.isfinite(vol):
            continue
        start = datetime.strptime(hour, "%Y-%m-%d-%H")
        if not start - timedelta(days=7) <= t <= start + timedelta(minutes=65):
            continue
        rank = (hour, t, vol, customer, (0, "") if meter is None else (1, meter))
        if rid not in best or rank < best[rid][0]:
            best[rid] = (rank, customer, t, vol)
    hourly = defaultdict(Decimal)
    for _, customer, t, vol in best.values():
        hourly[(customer, t.strftime("%Y-%m-%d-%H"))] += Decimal(str(vol))
    running, expected = defaultdict(Decimal), Counter()
    for customer, hour in sorted(hourly):
        running[(customer, hour[:7])] += hourly[(customer, hour)]
        expected[(customer, hour, round(float(hourly[(customer, hour)]), 6),
                  round(float(running[(customer, hour[:7])]), 6))] += 1
    got = Counter((r[0], r[1], round(r[2], 6), round(r[3], 6)) for r in jobs.json_billing_run(spark, folder).collect())
    assert got == expected


def test_line_reject_report_matches_python_json(spark, folder):
    rows = duckdb.sql(
        f"SELECT ingestion_hour, source_file, line FROM '{folder}/reading_lines.parquet'"
    ).fetchall()
    expected = {}
    for hour, name, line in rows:
        counts = expected.setdefault(name, [hour, 0, 0, 0, 0, 0])
        counts[1] += 1
        body = line.strip()
        if not body:
            counts[2] += 1
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            counts[3] += 1
        elif any(obj.get(k) is None for k in ("record_id", "customer_id", "recording_time")):
            counts[4] += 1
        else:
            vol = obj.get("usage_gallons")
            if not isinstance(vol, (int, float)) or isinstance(vol, bool) or not math.isfinite(vol):
                counts[5] += 1
    got = {r.source_file: [r.ingestion_hour, r.lines, r.blank, r.malformed, r.incomplete, r.bad_volume]
           for r in jobs.line_reject_report(spark, folder).collect()}
    assert got == expected
