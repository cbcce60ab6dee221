"""Reference SQL for the jobs, in DuckDB's dialect, over the input tables as views.

Each constant states what a job in ``meterflow.plans.jobs`` returns, written
the plain way (window functions, ``DISTINCT``, full recomputation) rather than
the way the job computes it, so tests can check one against the other.
"""

from __future__ import annotations

# Hour label of a delivery's ingestion folder, when it is one; admission bounds;
# and one survivor per record id among admitted deliveries.
_BATCH = """
WITH raw AS (
  SELECT *, CASE WHEN regexp_full_match(ingestion_hour, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(ingestion_hour, '%Y-%m-%d-%H') END AS t,
         recording_time AT TIME ZONE 'UTC' AS rt
  FROM meter_readings
), classified AS (
  SELECT *, CASE
      WHEN t IS NULL THEN 'bad_label'
      WHEN meter_id IS NULL AND customer_id IS NULL AND recording_time IS NULL
           AND usage_gallons IS NULL AND record_id IS NULL THEN 'broken'
      WHEN record_id IS NULL THEN 'missing_record_id'
      WHEN customer_id IS NULL THEN 'missing_customer_id'
      WHEN recording_time IS NULL THEN 'missing_recording_time'
      WHEN usage_gallons IS NULL OR NOT isfinite(usage_gallons) THEN 'bad_volume'
      WHEN rt < t - INTERVAL 7 DAY THEN 'too_late'
      WHEN rt > t + INTERVAL 65 MINUTE THEN 'future'
    END AS reason
  FROM raw
), admitted AS (
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, ingestion_hour,
         strftime(rt, '%Y-%m-%d-%H') AS recording_hour
  FROM classified WHERE reason IS NULL
), batch AS (
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingestion_hour, recording_time,
             usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
    FROM admitted) WHERE rn = 1
), ledger AS (
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM usage_ledger
  UNION ALL
  SELECT b.* FROM batch b ANTI JOIN usage_ledger l USING (recording_hour, record_id)
)"""


def _usage(source: str) -> str:
    return f"""
hourly AS (
  SELECT customer_id, recording_hour, SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS total
  FROM {source} GROUP BY 1, 2
)
SELECT customer_id, recording_hour, CAST(total AS DOUBLE) AS total_usage_gallons,
       CAST(SUM(total) OVER (PARTITION BY customer_id, substr(recording_hour, 1, 7)
            ORDER BY recording_hour ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative_usage_gallons
FROM hourly"""


ADMITTED_READINGS_SQL = _BATCH + "\nSELECT * FROM admitted"

QUARANTINED_DELIVERIES_SQL = (
    _BATCH
    + """
SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, ingestion_hour, source_file, reason
FROM classified WHERE reason IS NOT NULL"""
)

DEDUPLICATED_BATCH_SQL = (
    _BATCH
    + "\nSELECT record_id, meter_id, customer_id, recording_time, usage_gallons, recording_hour FROM batch"
)

UNSEEN_READINGS_SQL = (
    _BATCH
    + """
SELECT record_id, meter_id, customer_id, recording_time, usage_gallons, recording_hour
FROM batch b ANTI JOIN usage_ledger l USING (recording_hour, record_id)"""
)

LEDGER_HOURLY_USAGE_SQL = """
SELECT customer_id, recording_hour,
       CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS total_usage_gallons
FROM usage_ledger GROUP BY 1, 2"""

BATCH_MONTH_TO_DATE_SQL = _BATCH + "," + _usage("batch")

FULL_RUN_USAGE_SQL = _BATCH + "," + _usage("ledger")

MONTHLY_BILLS_SQL = (
    _BATCH
    + """
SELECT customer_id, substr(recording_hour, 1, 7) AS usage_month, max(recording_hour) AS last_hour,
       CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS billed_usage_gallons
FROM ledger GROUP BY 1, 2"""
)

RUN_COUNTS_SQL = (
    _BATCH
    + """
SELECT count(*) AS ledger_rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, recording_hour FROM ledger)) AS hourly_rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, recording_hour FROM ledger)) AS cumulative_rows,
       count(DISTINCT customer_id) AS customers
FROM ledger"""
)

METER_HOURLY_USAGE_SQL = (
    _BATCH
    + """
SELECT customer_id, meter_id, recording_hour, count(*) AS readings,
       CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS total_usage_gallons
FROM ledger GROUP BY 1, 2, 3"""
)

TOUCHED_RANGE_SQL = (
    _BATCH
    + """
, hours AS (SELECT DISTINCT ingestion_hour FROM raw WHERE t IS NOT NULL)
SELECT h.ingestion_hour, min(a.recording_hour) AS lo_hour, max(a.recording_hour) AS hi_hour,
       CAST(date_diff('hour', try_strptime(min(a.recording_hour), '%Y-%m-%d-%H'),
                      try_strptime(max(a.recording_hour), '%Y-%m-%d-%H')) + 1 AS BIGINT) AS hours_restated,
       count(a.recording_hour) AS admitted_rows
FROM hours h LEFT JOIN admitted a USING (ingestion_hour) GROUP BY 1"""
)

REJECT_REPORT_SQL = (
    _BATCH
    + """
SELECT ingestion_hour, reason, count(*) AS rejected_rows,
       COALESCE(CAST(SUM(CASE WHEN isfinite(usage_gallons) THEN CAST(usage_gallons AS DECIMAL(38, 6)) END)
                     AS DOUBLE), 0.0) AS gallons
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2"""
)

TOP_MONTHLY_USAGE_SQL = (
    _BATCH
    + """
, bills AS (
  SELECT customer_id, substr(recording_hour, 1, 7) AS usage_month,
         CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS billed_usage_gallons
  FROM ledger GROUP BY 1, 2
)
SELECT usage_month, rank, customer_id, billed_usage_gallons FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY usage_month
                 ORDER BY billed_usage_gallons DESC, customer_id) AS INTEGER) AS rank FROM bills)
WHERE rank <= 20"""
)

_WINDOW_HOURS = """
window_hours AS (
  SELECT run_id, strftime(h AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS ingestion_hour
  FROM run_windows, LATERAL (SELECT unnest(generate_series(
      date_trunc('hour', window_start),
      date_trunc('hour', window_end) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h)
  WHERE date_trunc('hour', window_end) > date_trunc('hour', window_start)
), per_hour AS (
  SELECT ingestion_hour, count(*) AS deliveries FROM meter_readings
  WHERE regexp_full_match(ingestion_hour, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(ingestion_hour, '%Y-%m-%d-%H') IS NOT NULL
  GROUP BY 1
)"""

WINDOW_PLAN_SQL = (
    "WITH"
    + _WINDOW_HOURS
    + """
, covered AS (
  SELECT run_id, count(*) AS hours, SUM(deliveries) AS deliveries
  FROM window_hours JOIN per_hour USING (ingestion_hour) GROUP BY 1
)
SELECT w.run_id, strftime(w.window_start AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS start_hour,
       strftime(w.window_end AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS end_hour,
       CASE WHEN w.window_end < w.window_start THEN 'refused'
            WHEN COALESCE(c.hours, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(COALESCE(c.hours, 0) AS BIGINT) AS hours, CAST(COALESCE(c.deliveries, 0) AS BIGINT) AS deliveries
FROM run_windows w LEFT JOIN covered c USING (run_id)"""
)

WINDOW_COVERAGE_SQL = (
    "WITH"
    + _WINDOW_HOURS
    + """
, cover AS (
  SELECT wh.ingestion_hour, count(*) AS times_covered, min(wh.run_id) AS first_run_id
  FROM window_hours wh JOIN run_windows w USING (run_id)
  WHERE w.window_end >= w.window_start GROUP BY 1
)
SELECT p.ingestion_hour, CAST(COALESCE(c.times_covered, 0) AS BIGINT) AS times_covered,
       c.first_run_id, p.deliveries
FROM per_hour p LEFT JOIN cover c USING (ingestion_hour)"""
)

def _replayed_ledger(windows: str) -> str:
    """Ledger left by running the windows of relation ``windows`` in run_id order."""
    return f"""
, accepted AS (SELECT * FROM {windows} WHERE window_end >= window_start),
run_hours AS (
  SELECT run_id, strftime(h AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS ingestion_hour
  FROM accepted, LATERAL (SELECT unnest(generate_series(
      date_trunc('hour', window_start),
      date_trunc('hour', window_end) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h)
  WHERE date_trunc('hour', window_end) > date_trunc('hour', window_start)
), per_run AS (
  SELECT * FROM (
    SELECT a.*, r.run_id, row_number() OVER (PARTITION BY r.run_id, a.record_id ORDER BY a.ingestion_hour,
             a.recording_time, a.usage_gallons, a.customer_id, a.meter_id NULLS FIRST) AS rn
    FROM admitted a JOIN run_hours r USING (ingestion_hour)) WHERE rn = 1
), first_stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY recording_hour, record_id ORDER BY run_id) AS k FROM per_run)
  WHERE k = 1
), replayed AS (
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM usage_ledger
  UNION ALL
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour
  FROM first_stored f ANTI JOIN usage_ledger l USING (recording_hour, record_id)
)"""


REPLAYED_SCHEDULE_USAGE_SQL = _BATCH + _replayed_ledger("run_windows") + "," + _usage("replayed")

# Two runs of one window each over the same interval, then two of another.
RERUN_LEDGER_SQL = (
    _BATCH
    + """
, rerun_windows AS (
  SELECT * FROM (VALUES
    (1, TIMESTAMPTZ '2025-11-17 00:00:00+00', TIMESTAMPTZ '2025-12-17 00:00:00+00'),
    (2, TIMESTAMPTZ '2025-11-17 00:00:00+00', TIMESTAMPTZ '2025-12-17 00:00:00+00'),
    (3, TIMESTAMPTZ '2025-12-10 00:00:00+00', TIMESTAMPTZ '2026-01-20 00:00:00+00'),
    (4, TIMESTAMPTZ '2025-12-10 00:00:00+00', TIMESTAMPTZ '2026-01-20 00:00:00+00'))
    AS w(run_id, window_start, window_end)
)"""
    + _replayed_ledger("rerun_windows")
    + "\nSELECT * FROM replayed"
)

# One-day windows from the first to the last day holding a parsing label.
BACKFILL_BY_DAY_USAGE_SQL = (
    _BATCH
    + """
, days AS (
  SELECT CAST(d AS TIMESTAMPTZ) AS window_start, CAST(d + INTERVAL 1 DAY AS TIMESTAMPTZ) AS window_end,
         row_number() OVER (ORDER BY d) AS run_id
  FROM (SELECT unnest(generate_series(date_trunc('day', min(t)), date_trunc('day', max(t)), INTERVAL 1 DAY)) AS d
        FROM raw WHERE t IS NOT NULL)
)"""
    + _replayed_ledger("days")
    + ","
    + _usage("replayed")
)

STREAM_LEDGER_USAGE_SQL = (
    _BATCH
    + """
, by_key AS (
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY recording_hour, record_id ORDER BY ingestion_hour,
             recording_time, usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
    FROM admitted) WHERE rn = 1
), streamed AS (
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM usage_ledger
  UNION ALL SELECT k.* FROM by_key k ANTI JOIN usage_ledger l USING (recording_hour, record_id)
),"""
    + _usage("streamed")
)


INGESTION_WINDOW_SQL = """
SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, ingestion_hour, source_file
FROM meter_readings WHERE ingestion_hour >= '2025-12-01-10' AND ingestion_hour < '2025-12-03-12'"""

INGESTION_TIME_SQL = _BATCH + "\nSELECT record_id, ingestion_hour, t AS ingestion_time FROM raw"

NOT_TOO_LATE_SQL = (
    _BATCH
    + """
SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, ingestion_hour, source_file
FROM raw WHERE t IS NOT NULL AND rt >= t - INTERVAL 7 DAY"""
)

NOT_FUTURE_SQL = (
    _BATCH
    + """
SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, ingestion_hour, source_file
FROM raw WHERE t IS NOT NULL AND rt <= t + INTERVAL 65 MINUTE"""
)

RECORDING_HOUR_LABELS_SQL = (
    _BATCH
    + """
SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, ingestion_hour,
       strftime(rt, '%Y-%m-%d-%H') AS recording_hour
FROM raw"""
)

CONFLICTING_RETRIES_SQL = (
    _BATCH
    + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingestion_hour, recording_time,
            usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
  FROM admitted
)
SELECT record_id, count(*) AS deliveries,
       count(DISTINCT (COALESCE(meter_id, chr(0)) || chr(1) || customer_id || chr(1)
                       || CAST(recording_time AS VARCHAR) || chr(1) || CAST(usage_gallons AS VARCHAR))) AS versions,
       max(CASE WHEN rn = 1 THEN recording_time END) AS kept_recording_time,
       max(CASE WHEN rn = 1 THEN usage_gallons END) AS kept_usage_gallons,
       min(usage_gallons) AS min_usage_gallons, max(usage_gallons) AS max_usage_gallons
FROM ranked GROUP BY record_id HAVING versions > 1"""
)

REUSED_RECORD_IDS_SQL = (
    _BATCH
    + """
, uses AS (
  SELECT record_id, recording_hour, false AS stored FROM admitted
  UNION ALL SELECT record_id, recording_hour, true FROM usage_ledger
)
SELECT record_id, count(DISTINCT recording_hour) AS hours, min(recording_hour) AS first_hour,
       max(recording_hour) AS last_hour, bool_or(stored) AS in_ledger
FROM uses GROUP BY record_id HAVING count(DISTINCT recording_hour) >= 2"""
)

METER_CLOCK_DRIFT_SQL = (
    _BATCH
    + """
, drift AS (
  SELECT meter_id, customer_id,
         (epoch_us(rt) - epoch_us(t)) / 60000000.0 - 60 AS ahead
  FROM raw WHERE meter_id IS NOT NULL AND recording_time IS NOT NULL AND t IS NOT NULL
)
SELECT meter_id, min(customer_id) AS customer_id, count(*) FILTER (WHERE ahead > 0) AS ahead_rows,
       count(*) FILTER (WHERE ahead > 5) AS refused_rows, max(ahead) AS max_ahead_minutes
FROM drift GROUP BY meter_id HAVING count(*) FILTER (WHERE ahead > 0) > 0"""
)

CUSTOMER_ID_VARIANTS_SQL = """
WITH ids AS (
  SELECT customer_id FROM meter_readings WHERE customer_id IS NOT NULL
  UNION ALL SELECT customer_id FROM usage_ledger WHERE customer_id IS NOT NULL
)
SELECT upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS canonical_id,
       count(DISTINCT customer_id) AS variants, count(*) AS rows
FROM ids GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2"""

IGNORED_CORRECTIONS_SQL = (
    _BATCH
    + """
SELECT b.recording_hour, b.record_id, l.customer_id, l.usage_gallons AS stored_usage_gallons,
       b.usage_gallons AS sent_usage_gallons
FROM batch b JOIN usage_ledger l USING (recording_hour, record_id)
WHERE b.usage_gallons <> l.usage_gallons OR b.customer_id IS DISTINCT FROM l.customer_id"""
)

AFFECTED_MONTHS_SQL = (
    _BATCH
    + """
SELECT ingestion_hour, substr(recording_hour, 1, 7) AS usage_month, count(*) AS admitted_rows
FROM admitted GROUP BY 1, 2"""
)

RECOMPUTE_HORIZON_SQL = (
    _BATCH
    + """
, hours AS (SELECT DISTINCT ingestion_hour FROM raw WHERE t IS NOT NULL),
hi AS (SELECT ingestion_hour, max(recording_hour) AS hi_hour FROM admitted GROUP BY 1)
SELECT h.ingestion_hour, hi.hi_hour,
       CASE WHEN hi.hi_hour IS NULL THEN (SELECT max(recording_hour) FROM usage_ledger)
            ELSE greatest(hi.hi_hour, (SELECT max(recording_hour) FROM usage_ledger)) END AS horizon_hour
FROM hours h LEFT JOIN hi USING (ingestion_hour)"""
)

MONTH_CONTEXT_SQL = (
    _BATCH
    + """
, hourly AS (
  SELECT customer_id, recording_hour, CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS total_usage_gallons
  FROM batch GROUP BY 1, 2
), months AS (
  SELECT DISTINCT substr(recording_hour, 1, 7) AS m FROM hourly
  WHERE recording_hour BETWEEN '2025-12-30-00' AND '2026-01-31-23'
)
SELECT customer_id, recording_hour, total_usage_gallons, substr(recording_hour, 1, 7) AS usage_month
FROM hourly WHERE substr(recording_hour, 1, 7) IN (SELECT m FROM months) AND recording_hour <= '2026-01-31-23'"""
)

CARRY_FORWARD_SQL = (
    "SELECT customer_id, recording_hour, cumulative_usage_gallons FROM ("
    + BATCH_MONTH_TO_DATE_SQL
    + ") WHERE recording_hour >= '2025-12-15-00'"
)

_BILLS = """
bills AS (
  SELECT customer_id, substr(recording_hour, 1, 7) AS usage_month,
         CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS billed_usage_gallons
  FROM ledger GROUP BY 1, 2
)"""

BILL_FINALITY_SQL = (
    _BATCH
    + ","
    + _BILLS
    + """
SELECT customer_id, usage_month, billed_usage_gallons,
       TIMESTAMP '2026-01-15 00:00:00' >= strptime(usage_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH + INTERVAL 7 DAY
         AS is_final
FROM bills"""
)

BILL_AS_OF_SQL = (
    _BATCH.replace("FROM meter_readings\n)", "FROM meter_readings WHERE ingestion_hour < '2026-01-01-06'\n)")
    + ","
    + _BILLS
    + "\nSELECT customer_id, usage_month, billed_usage_gallons FROM bills"
)

BILL_CHANGES_AFTER_CLOSE_SQL = (
    _BATCH
    + ","
    + _BILLS
    + """
, closes AS (
  SELECT DISTINCT usage_month,
         strftime(strptime(usage_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m-%d-%H') AS cutoff
  FROM bills
), batch_at_close AS (
  SELECT * FROM (
    SELECT a.*, c.usage_month AS closing, row_number() OVER (PARTITION BY c.usage_month, a.record_id
             ORDER BY a.ingestion_hour, a.recording_time, a.usage_gallons, a.customer_id, a.meter_id NULLS FIRST) AS rn
    FROM admitted a JOIN closes c ON a.ingestion_hour < c.cutoff) WHERE rn = 1
), ledger_at_close AS (
  SELECT c.usage_month AS closing, l.customer_id, l.recording_hour, l.usage_gallons
  FROM usage_ledger l JOIN closes c ON substr(l.recording_hour, 1, 7) = c.usage_month
  UNION ALL
  SELECT b.closing, b.customer_id, b.recording_hour, b.usage_gallons
  FROM batch_at_close b ANTI JOIN usage_ledger l USING (recording_hour, record_id)
  WHERE substr(b.recording_hour, 1, 7) = b.closing
), at_close AS (
  SELECT customer_id, closing AS usage_month,
         CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS at_close_gallons
  FROM ledger_at_close GROUP BY 1, 2
)
SELECT customer_id, usage_month, a.at_close_gallons, b.billed_usage_gallons AS final_gallons,
       COALESCE(b.billed_usage_gallons, 0) - COALESCE(a.at_close_gallons, 0) AS delta_gallons
FROM at_close a FULL JOIN bills b USING (customer_id, usage_month)
WHERE a.at_close_gallons IS DISTINCT FROM b.billed_usage_gallons"""
)

USAGE_SUMMARY_SQL = (
    _BATCH
    + ","
    + _usage("ledger").replace("\nSELECT customer_id", "\n, usage AS (SELECT customer_id", 1)
    + """)
SELECT 'total_usage_gallons' AS metric, count(*) AS n,
       CAST(avg(CAST(total_usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS mean,
       stddev_samp(total_usage_gallons) AS stddev, min(total_usage_gallons) AS min_value,
       max(total_usage_gallons) AS max_value FROM usage
UNION ALL
SELECT 'cumulative_usage_gallons', count(*), CAST(avg(CAST(cumulative_usage_gallons AS DECIMAL(38, 6))) AS DOUBLE),
       stddev_samp(cumulative_usage_gallons), min(cumulative_usage_gallons), max(cumulative_usage_gallons)
FROM usage"""
)

PREVIEW_SQL = "SELECT * FROM (" + FULL_RUN_USAGE_SQL + ") ORDER BY customer_id, recording_hour LIMIT 10"

RETRY_PROFILE_SQL = """
WITH rows AS (
  SELECT ingestion_hour, record_id FROM meter_readings
  WHERE record_id IS NOT NULL AND regexp_full_match(ingestion_hour, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(ingestion_hour, '%Y-%m-%d-%H') IS NOT NULL
), ids AS (
  SELECT DISTINCT ingestion_hour, record_id FROM rows
), firsts AS (
  SELECT record_id, min(ingestion_hour) AS first_hour FROM ids GROUP BY 1
)
SELECT ingestion_hour, (SELECT count(*) FROM rows r WHERE r.ingestion_hour = i.ingestion_hour) AS deliveries,
       count(*) AS distinct_ids,
       (SELECT count(*) FROM rows r WHERE r.ingestion_hour = i.ingestion_hour) - count(*) AS repeats_in_hour,
       count(*) FILTER (WHERE f.first_hour < i.ingestion_hour) AS carried_over
FROM ids i JOIN firsts f USING (record_id) GROUP BY 1"""

LATENESS_PROFILE_SQL = (
    _BATCH
    + """
SELECT strftime(t, '%Y-%m-%d') AS ingestion_day,
       CAST(floor((epoch_us(t) - epoch_us(rt)) / 3600000000.0) AS BIGINT) AS delay_hours,
       count(*) AS deliveries,
       count(*) FILTER (WHERE rt BETWEEN t - INTERVAL 7 DAY AND t + INTERVAL 65 MINUTE) AS admitted
FROM raw WHERE recording_time IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2"""
)

CREATED_LEDGER_SQL = (
    _BATCH
    + "\nSELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM batch"
)

MERGED_LEDGER_SQL = _BATCH + "\nSELECT * FROM ledger"

REPLACED_HOURS_SQL = (
    _BATCH
    + """
SELECT customer_id, recording_hour, CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS total_usage_gallons
FROM (SELECT * FROM usage_ledger WHERE recording_hour NOT BETWEEN '2025-11-10-00' AND '2025-11-16-23'
      UNION ALL SELECT * FROM ledger WHERE recording_hour BETWEEN '2025-11-10-00' AND '2025-11-16-23')
GROUP BY 1, 2"""
)

REPLACED_FROM_SQL = (
    _BATCH
    + """
, stored AS (SELECT * FROM ("""
    + "WITH" + _usage("usage_ledger")
    + """)), fresh AS (SELECT * FROM (WITH"""
    + _usage("ledger")
    + """))
SELECT customer_id, recording_hour, cumulative_usage_gallons FROM stored WHERE recording_hour < '2025-11-12-00'
UNION ALL
SELECT customer_id, recording_hour, cumulative_usage_gallons FROM fresh WHERE recording_hour >= '2025-11-12-00'"""
)

READ_HOURS_SQL = """
SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM usage_ledger
WHERE recording_hour BETWEEN '2025-11-08-00' AND '2025-11-09-23'"""

LANDED_READINGS_SQL = """
SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, ingestion_hour FROM meter_readings"""

STORED_LEDGER_USAGE_SQL = "WITH" + _usage("usage_ledger")

STREAM_DEDUP_SQL = (
    _BATCH
    + """
SELECT record_id, meter_id, customer_id, recording_time, usage_gallons, recording_hour, ingestion_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingestion_hour, recording_time, usage_gallons,
            customer_id, meter_id NULLS FIRST) AS rn FROM admitted) WHERE rn = 1"""
)

STREAM_HOURLY_WINDOWS_SQL = (
    "WITH kept AS ("
    + STREAM_DEDUP_SQL
    + """)
SELECT customer_id, date_trunc('hour', recording_time) AS window_start,
       date_trunc('hour', recording_time) + INTERVAL 1 HOUR AS window_end,
       CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS total_usage_gallons
FROM kept GROUP BY 1, 2, 3"""
)

STREAM_MONTHLY_BILLS_SQL = (
    "WITH streamed AS ("
    + STREAM_LEDGER_USAGE_SQL
    + """)
SELECT customer_id, substr(recording_hour, 1, 7) AS usage_month,
       CAST(SUM(CAST(total_usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS billed_usage_gallons
FROM streamed GROUP BY 1, 2"""
)

SILENT_METERS_SQL = (
    _BATCH
    + """
, edge AS (SELECT max(recording_time AT TIME ZONE 'UTC') AS e FROM admitted WHERE meter_id IS NOT NULL),
meters AS (
  SELECT meter_id, min(customer_id) AS customer_id, max(recording_time) AS last_recording_time,
         max(ingestion_hour) AS last_ingestion_hour, count(*) AS readings,
         max(recording_time AT TIME ZONE 'UTC') AS last_rt
  FROM admitted WHERE meter_id IS NOT NULL GROUP BY 1
)
SELECT meter_id, customer_id, last_recording_time, last_ingestion_hour, readings,
       (epoch_us((SELECT e FROM edge)) - epoch_us(last_rt)) / 3600000000.0 AS silent_hours
FROM meters WHERE (epoch_us((SELECT e FROM edge)) - epoch_us(last_rt)) / 3600000000.0 > 24"""
)

# Two runs on the stored ledger: ingestion hours before 2025-12-20-00, then the rest.
LATE_RESTATEMENT_SQL = (
    _BATCH
    + """
, first_batch AS (
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingestion_hour, recording_time,
              usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
    FROM admitted WHERE ingestion_hour < '2025-12-20-00') WHERE rn = 1
), second_batch AS (
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingestion_hour, recording_time,
              usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
    FROM admitted WHERE ingestion_hour >= '2025-12-20-00') WHERE rn = 1
), ledger1 AS (
  SELECT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM usage_ledger
  UNION ALL SELECT b.* FROM first_batch b ANTI JOIN usage_ledger l USING (recording_hour, record_id)
), ledger2 AS (
  SELECT * FROM ledger1
  UNION ALL SELECT b.* FROM second_batch b ANTI JOIN ledger1 l USING (recording_hour, record_id)
), old AS (SELECT * FROM (WITH"""
    + _usage("ledger1")
    + """)), new AS (SELECT * FROM (WITH"""
    + _usage("ledger2")
    + """))
SELECT customer_id, recording_hour, o.total_usage_gallons AS old_total_usage_gallons,
       n.total_usage_gallons AS new_total_usage_gallons,
       o.cumulative_usage_gallons AS old_cumulative_usage_gallons,
       n.cumulative_usage_gallons AS new_cumulative_usage_gallons
FROM old o FULL JOIN new n USING (customer_id, recording_hour)
WHERE o.total_usage_gallons IS DISTINCT FROM n.total_usage_gallons
   OR o.cumulative_usage_gallons IS DISTINCT FROM n.cumulative_usage_gallons"""
)

# --- corrections, withdrawals and totals by date -------------------------------

# One reading per ledger key: what runs that deduplicate by that key would store.
_KEYED = (
    _BATCH
    + """, opening AS (
  SELECT DISTINCT meter_id, customer_id, recording_time, usage_gallons, record_id, recording_hour FROM usage_ledger
), firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY recording_hour, record_id ORDER BY ingestion_hour, recording_time,
             usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
    FROM admitted) WHERE rn = 1
)"""
)

CORRECTED_LEDGER_USAGE_SQL = (
    _KEYED
    + """, versions AS (
  SELECT *, row_number() OVER (PARTITION BY recording_hour, record_id ORDER BY ingestion_hour DESC,
         recording_time, usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
  FROM (SELECT * FROM admitted
        UNION ALL BY NAME SELECT *, '' AS ingestion_hour FROM opening)
), corrected AS (SELECT * FROM versions WHERE rn = 1), """
    + _usage("corrected")
)


def _usage_of(name: str, source: str) -> str:
    return f"{name} AS (WITH {_usage(source)})"


WITHDRAWN_DAY_SQL = (
    _KEYED
    + """, with_day AS (
  SELECT * FROM opening UNION ALL BY NAME
  SELECT * EXCLUDE (ingestion_hour) FROM firsts ANTI JOIN opening USING (recording_hour, record_id)
), others AS (
  SELECT * EXCLUDE (ingestion_hour, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY recording_hour, record_id ORDER BY ingestion_hour, recording_time,
             usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
    FROM admitted WHERE ingestion_hour NOT BETWEEN '2025-12-10-00' AND '2025-12-10-23') WHERE rn = 1
), without_day AS (
  SELECT * FROM opening UNION ALL BY NAME
  SELECT * FROM others ANTI JOIN opening USING (recording_hour, record_id)
), """
    + _usage_of("old", "with_day")
    + ", "
    + _usage_of("new", "without_day")
    + """
SELECT customer_id, recording_hour, old.total_usage_gallons, new.total_usage_gallons,
       old.cumulative_usage_gallons, new.cumulative_usage_gallons
FROM old FULL JOIN new USING (customer_id, recording_hour)
WHERE old.total_usage_gallons IS DISTINCT FROM new.total_usage_gallons
   OR old.cumulative_usage_gallons IS DISTINCT FROM new.cumulative_usage_gallons"""
)

BILLS_BY_CUTOFF_SQL = (
    _BATCH
    + """, days AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-11-17', (SELECT date_trunc('day', max(t)) FROM raw) + INTERVAL 1 DAY,
         INTERVAL 1 DAY)) AS c
), cutoffs AS (SELECT c, strftime(c, '%Y-%m-%d-%H') AS cutoff FROM days
), sent AS (
  SELECT * FROM (
    SELECT a.*, cutoff, c, row_number() OVER (PARTITION BY cutoff, record_id ORDER BY ingestion_hour, recording_time,
           usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
    FROM admitted a JOIN cutoffs ON ingestion_hour < cutoff) WHERE rn = 1
), stored AS (
  SELECT c, cutoff, customer_id, recording_hour, usage_gallons FROM (SELECT DISTINCT * FROM usage_ledger), cutoffs
  UNION ALL BY NAME
  SELECT c, cutoff, customer_id, recording_hour, usage_gallons FROM sent ANTI JOIN usage_ledger USING (recording_hour, record_id)
)
SELECT customer_id, substr(recording_hour, 1, 7) AS usage_month, cutoff,
       CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS billed_usage_gallons
FROM stored
WHERE c <= strptime(substr(recording_hour, 1, 7) || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH + INTERVAL 7 DAY
GROUP BY 1, 2, 3"""
)

RESTATED_BY_DAY_SQL = (
    _KEYED
    + """, dated AS (
  SELECT customer_id, recording_hour, usage_gallons, '' AS day FROM opening
  UNION ALL
  SELECT customer_id, recording_hour, usage_gallons, substr(ingestion_hour, 1, 10)
  FROM firsts ANTI JOIN opening USING (recording_hour, record_id)
), days AS (SELECT DISTINCT day FROM dated
), hourly AS (
  SELECT days.day, customer_id, recording_hour, SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS total
  FROM dated JOIN days ON dated.day <= days.day GROUP BY ALL
), totals AS (
  SELECT *, CAST(SUM(total) OVER (PARTITION BY day, customer_id, substr(recording_hour, 1, 7)
         ORDER BY recording_hour ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative FROM hourly
), followed AS (
  SELECT *, lag(cumulative) OVER (PARTITION BY customer_id, recording_hour ORDER BY day) AS old FROM totals
)
SELECT day, customer_id, recording_hour, old, cumulative FROM followed
WHERE day <> '' AND old IS DISTINCT FROM cumulative"""
)

COMPACTED_HOURS_SQL = (
    _KEYED
    + """, stored AS (
  SELECT recording_hour, usage_gallons, '' AS day FROM opening UNION ALL BY NAME
  SELECT recording_hour, usage_gallons, substr(ingestion_hour, 1, 10) AS day
  FROM firsts ANTI JOIN opening USING (recording_hour, record_id)
), hours AS (
  SELECT recording_hour, COUNT(*) AS readings, CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE) AS total,
         strptime(recording_hour, '%Y-%m-%d-%H') + INTERVAL 1 HOUR + INTERVAL 7 DAY <= TIMESTAMP '2026-01-06' AS is_closed,
         COUNT(DISTINCT day) AS files
  FROM stored GROUP BY 1
)
SELECT recording_hour, readings, total, is_closed, files, CASE WHEN is_closed THEN 1 ELSE files END FROM hours"""
)

_KEYED_LEDGER = (
    _KEYED
    + """, stored AS (
  SELECT * FROM opening UNION ALL BY NAME
  SELECT * EXCLUDE (ingestion_hour) FROM firsts ANTI JOIN opening USING (recording_hour, record_id)
)"""
)

DOUBLE_BILLED_SQL = (
    _KEYED_LEDGER.replace("FROM meter_readings", "FROM (FROM meter_readings UNION ALL BY NAME FROM relayed_readings)")
    + """
SELECT a.meter_id, a.record_id, a.recording_time, b.record_id, b.recording_time, a.usage_gallons
FROM stored a JOIN stored b ON a.meter_id = b.meter_id AND a.usage_gallons = b.usage_gallons
 AND a.record_id <> b.record_id AND a.usage_gallons <> 0
 AND b.recording_time < a.recording_time + INTERVAL 5 MINUTE
 AND (a.recording_time, a.record_id) < (b.recording_time, b.record_id)"""
)

METER_OUTAGES_SQL = (
    _KEYED_LEDGER
    + """, followed AS (
  SELECT meter_id, recording_time AS before,
         lead(recording_time) OVER (PARTITION BY meter_id ORDER BY recording_time) AS after
  FROM stored WHERE meter_id IS NOT NULL
)
SELECT meter_id, before, after, (epoch_us(after) - epoch_us(before)) / 3600000000 AS gap_hours
FROM followed WHERE after > before + INTERVAL 24 HOUR"""
)

METER_HANDOVERS_SQL = (
    _KEYED_LEDGER
    + """, held AS (
  SELECT s.*, (SELECT arg_max(a.customer_id, (a.effective_from, a.assignment_id)) FROM meter_assignments a
               WHERE a.meter_id = s.meter_id AND a.effective_from <= s.recording_time) AS holder
  FROM stored s
)
SELECT meter_id, customer_id, holder, substr(recording_hour, 1, 7), COUNT(*),
       CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE)
FROM held WHERE customer_id <> holder AND meter_id IS NOT NULL GROUP BY 1, 2, 3, 4"""
)

ACTIVE_CUSTOMERS_SQL = (
    _KEYED_LEDGER
    + """, dated AS (
  SELECT DISTINCT customer_id, CAST(substr(recording_hour, 1, 10) AS DATE) AS day FROM stored
), days AS (
  SELECT CAST(substr(recording_hour, 1, 10) AS DATE) AS day, COUNT(*) AS readings FROM stored GROUP BY 1
)
SELECT strftime(days.day, '%Y-%m-%d') AS usage_day,
       CAST(COUNT(DISTINCT customer_id) FILTER (dated.day = days.day) AS DOUBLE) AS customers_1_day,
       CAST(COUNT(DISTINCT customer_id) FILTER (dated.day > days.day - 7) AS DOUBLE) AS customers_7_days,
       CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS customers_30_days, ANY_VALUE(readings) AS readings
FROM days JOIN dated ON dated.day <= days.day AND dated.day > days.day - 30
GROUP BY days.day"""
)

EXPECTED_BILLS_SQL = (
    _KEYED
    + """, sent AS (
  SELECT *, date_diff('hour', strptime(recording_hour, '%Y-%m-%d-%H'), strptime(ingestion_hour, '%Y-%m-%d-%H')) AS delay
  FROM (SELECT * FROM firsts WHERE ingestion_hour < '2026-01-01-00') ANTI JOIN opening USING (recording_hour, record_id)
), known AS (SELECT delay FROM sent WHERE recording_hour >= '2025-11-17-00' AND recording_hour < '2025-12-24-00'
), ages AS (
  SELECT DISTINCT recording_hour,
         date_diff('hour', strptime(recording_hour, '%Y-%m-%d-%H'), TIMESTAMP '2026-01-01') AS age FROM sent
), shares AS (
  SELECT recording_hour, (SELECT AVG(CASE WHEN delay < age THEN 1.0 ELSE 0.0 END) FROM known) AS share FROM ages
), used AS (
  SELECT customer_id, recording_hour, usage_gallons, COALESCE(NULLIF(share, 0), 1) AS share FROM sent JOIN shares USING (recording_hour)
  UNION ALL SELECT customer_id, recording_hour, usage_gallons, 1 FROM opening
)
SELECT customer_id, CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE), SUM(usage_gallons / share)
FROM used WHERE recording_hour LIKE '2025-12%' GROUP BY 1"""
)

MISSED_FILES_SQL = (
    _KEYED
    + """, landed AS (SELECT source_file, MIN(landed_at) AS landed_at FROM file_landings GROUP BY 1
), read_files AS (
  SELECT DISTINCT source_file FROM (SELECT DISTINCT source_file, t FROM raw WHERE t IS NOT NULL) JOIN landed USING (source_file)
  JOIN run_windows ON landed_at <= requested_at AND t >= date_trunc('hour', window_start AT TIME ZONE 'UTC')
                  AND t < date_trunc('hour', window_end AT TIME ZONE 'UTC')
), deliveries AS (
  SELECT c.* EXCLUDE (reason, t, rt, source_file), strftime(rt, '%Y-%m-%d-%H') AS recording_hour, r.source_file IS NULL AS missed
  FROM classified c LEFT JOIN read_files r USING (source_file) WHERE reason IS NULL
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY recording_hour, record_id ORDER BY missed, ingestion_hour, recording_time,
             usage_gallons, customer_id, meter_id NULLS FIRST) AS rn
    FROM deliveries ANTI JOIN opening USING (recording_hour, record_id)) WHERE rn = 1
  UNION ALL BY NAME SELECT *, false AS missed FROM opening
)
SELECT customer_id, substr(recording_hour, 1, 7) AS usage_month, COUNT(*) FILTER (missed) AS added_readings,
       CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) FILTER (NOT missed) AS DOUBLE),
       CAST(SUM(CAST(usage_gallons AS DECIMAL(38, 6))) AS DOUBLE)
FROM stored GROUP BY 1, 2 HAVING COUNT(*) FILTER (missed) > 0"""
)
