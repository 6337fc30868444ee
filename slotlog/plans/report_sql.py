"""Reference SQL (DuckDB dialect) stating what each exact report returns.

Each constant is one complete query over the tables registered as views under their own names
(``log_lines``, ``log_files``, ``live_lines``, ``ip_responses``). The clean-line steps are written
here in the plainest form: one window per file and one per (slot, work unit) label, without the
chunking the Spark jobs use to spread hot keys. Tests run both and compare, so the SQL checks the
Spark plans independently.
"""

# Clean lines of manifest-listed archived files, then the event tables built on them.
_CLEAN = r"""
listed AS (
    SELECT DISTINCT client_id, log_file_name FROM log_files
),
kept AS (
    SELECT DISTINCT l.client_id, l.log_file_name, l.line_no, l.message
    FROM log_lines AS l
    JOIN listed AS f ON l.client_id = f.client_id AND l.log_file_name = f.log_file_name
    WHERE l.message <> '' AND NOT starts_with(l.message, '*')
),
named AS (
    SELECT *, regexp_extract(log_file_name, '\d+') AS name_digits FROM kept
),
parsed AS (
    SELECT client_id, log_file_name, line_no,
        substr(message, 1, 8) AS log_time,
        trim(substr(message, 10, 9991), ' ' || chr(9) || chr(13) || chr(10)) AS message,
        CASE WHEN length(name_digits) >= 8
             THEN CAST(try_strptime(substr(name_digits, 1, 8), '%Y%m%d') AS DATE) END AS file_date
    FROM named
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(log_time, '\d\d:\d\d:\d\d')
              AND TRY_CAST(substr(log_time, 1, 2) AS INTEGER) < 24
              AND TRY_CAST(substr(log_time, 4, 2) AS INTEGER) < 60
              AND TRY_CAST(substr(log_time, 7, 2) AS INTEGER) < 60
             THEN file_date + TRY_CAST(log_time AS TIME) END AS raw_timestamp
    FROM parsed
),
lagged AS (
    SELECT *,
        date_diff('second',
            last_value(raw_timestamp IGNORE NULLS) OVER (
                PARTITION BY client_id, log_file_name ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            raw_timestamp) AS lagged_time_diff
    FROM timed
),
rolled AS (
    SELECT *,
        CAST(sum(CASE WHEN lagged_time_diff < 0 THEN 1 ELSE 0 END) OVER (
            PARTITION BY client_id, log_file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS is_date_rollover
    FROM lagged
),
clean AS (
    SELECT client_id, log_file_name, line_no, message,
        CAST(file_date + is_date_rollover AS DATE) AS log_date,
        log_time,
        raw_timestamp + to_days(is_date_rollover) AS log_timestamp,
        lagged_time_diff, is_date_rollover,
        string_split(message, ':')[1] AS t1, string_split(message, ':')[2] AS t2,
        string_split(message, ':')[3] AS t3, string_split(message, ':')[4] AS t4,
        string_split(message, ':')[5] AS t5, string_split(message, ':')[6] AS t6,
        string_split(message, ':')[7] AS t7, string_split(message, ':')[8] AS t8,
        string_split(message, ':')[9] AS t9, string_split(message, ':')[10] AS t10,
        string_split(message, ':')[11] AS t11, string_split(message, ':')[12] AS t12,
        string_split(message, ':')[13] AS t13
    FROM rolled
),
work_units AS (
    SELECT client_id, log_file_name, line_no, log_date, log_time, log_timestamp,
        t1 AS work_unit, substr(t2, 3) AS folding_slot, t3, t4, t5, message
    FROM clean WHERE regexp_matches(t2, 'FS\d')
),
credit_events AS (
    SELECT client_id, log_file_name, line_no, work_unit, folding_slot,
        TRY_CAST(regexp_extract(t3, '\d+') AS DOUBLE) AS credits_attributed,
        log_time, log_date, log_timestamp
    FROM work_units WHERE contains(t3, 'Final')
),
transfer_events AS (
    SELECT client_id, log_file_name, line_no, folding_slot, work_unit, log_date, log_time,
        log_timestamp, network_direction,
        CASE regexp_extract(t3, '(\d+(?:\.\d+)?)(\p{L})', 2)
            WHEN 'K' THEN TRY_CAST(regexp_extract(t3, '(\d+(?:\.\d+)?)(\p{L})', 1) AS DOUBLE) / 1000
            WHEN 'M' THEN TRY_CAST(regexp_extract(t3, '(\d+(?:\.\d+)?)(\p{L})', 1) AS DOUBLE)
            WHEN 'G' THEN TRY_CAST(regexp_extract(t3, '(\d+(?:\.\d+)?)(\p{L})', 1) AS DOUBLE) * 1000
        END AS usage_mib,
        t3
    FROM work_units
    JOIN (VALUES ('download', 'Downloading'), ('upload', 'Uploading')) AS marks (network_direction, mark)
      ON contains(t3, mark)
),
connection_events AS (
    SELECT client_id, log_file_name, line_no, log_date, log_time, log_timestamp, folding_slot,
        work_unit, NULLIF(regexp_extract(t3, '\d+\.\d+\.\d+\.\d+'), '') AS ip_address
    FROM work_units WHERE contains(t3, 'Connecting')
),
progress_steps AS (
    SELECT client_id, log_file_name, line_no, log_date, log_time, log_timestamp,
        substr(t2, 3) AS folding_slot, t1 AS work_unit, t3 AS core, t4 AS progress_message
    FROM clean WHERE starts_with(t3, '0x') AND contains(t4, 'Completed')
),
flagged AS (
    SELECT *, contains(progress_message, '100%)') AS end_flag FROM progress_steps
),
numbered_runs AS (
    SELECT *,
        COALESCE(sum(CASE WHEN end_flag THEN 1 ELSE 0 END) OVER (
            PARTITION BY client_id, folding_slot, work_unit
            ORDER BY log_timestamp ASC NULLS LAST, log_file_name, line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run_number
    FROM flagged
),
runs AS (
    SELECT *, folding_slot || '-' || work_unit || '-' || CAST(run_number AS VARCHAR) AS work_id
    FROM numbered_runs
),
steps AS (
    SELECT *,
        lag(log_timestamp) OVER (
            PARTITION BY client_id, work_id
            ORDER BY log_timestamp ASC NULLS LAST, log_file_name, line_no) AS previous_step_timestamp
    FROM runs
),
step_durations AS (
    SELECT *,
        CASE WHEN date_diff('second', previous_step_timestamp, log_timestamp) > 1000 THEN 0
             ELSE date_diff('second', previous_step_timestamp, log_timestamp) END AS step_time_diff
    FROM steps
),
processing_time AS (
    SELECT client_id, folding_slot, work_unit, work_id, log_date,
        COALESCE(sum(step_time_diff), 0) / 3600.0 AS total_processing_time
    FROM step_durations GROUP BY ALL
),
file_spans AS (
    SELECT client_id, log_file_name, log_date,
        date_diff('second', min(log_timestamp), max(log_timestamp)) AS span
    FROM clean WHERE log_timestamp IS NOT NULL GROUP BY ALL
),
day_spans AS (
    SELECT client_id, log_date, sum(span) AS seconds FROM file_spans GROUP BY ALL
),
uptime_days AS (
    SELECT client_id, CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date
    FROM day_spans GROUP BY client_id
),
daily_uptime AS (
    SELECT d.client_id, d.log_date, CAST(COALESCE(s.seconds, 0) AS BIGINT) AS total_log_duration
    FROM uptime_days AS d LEFT JOIN day_spans AS s
      ON d.client_id = s.client_id AND d.log_date = s.log_date
),
total_uptime AS (
    SELECT client_id, sum(total_log_duration) / 3600.0 AS total_hours FROM daily_uptime GROUP BY ALL
),
daily_idle_time AS (
    SELECT p.client_id, p.log_date, p.folding_slot,
        p.daily_processing_time,
        u.total_log_duration / 3600.0 AS daily_log_hours,
        u.total_log_duration / 3600.0 - p.daily_processing_time AS daily_idle_time
    FROM (SELECT client_id, log_date, folding_slot, sum(total_processing_time) AS daily_processing_time
          FROM processing_time GROUP BY ALL) AS p
    LEFT JOIN daily_uptime AS u ON p.client_id = u.client_id AND p.log_date = u.log_date
),
utilisation AS (
    SELECT a.client_id, a.folding_slot, a.total_active_hours, t.total_hours AS total_log_hours,
        t.total_hours - a.total_active_hours AS total_idle_hours
    FROM (SELECT client_id, folding_slot, sum(total_processing_time) AS total_active_hours
          FROM processing_time GROUP BY ALL) AS a
    LEFT JOIN total_uptime AS t ON a.client_id = t.client_id
),
transfer_sums AS (
    SELECT client_id, folding_slot, network_direction, log_date, sum(usage_mib) AS mib
    FROM transfer_events WHERE log_date IS NOT NULL GROUP BY ALL
),
transfer_grid AS (
    SELECT s.client_id, s.folding_slot, d.network_direction, g.log_date
    FROM (SELECT DISTINCT client_id, folding_slot FROM transfer_sums) AS s
    JOIN (SELECT DISTINCT client_id, network_direction FROM transfer_sums) AS d
      ON s.client_id = d.client_id
    JOIN (SELECT client_id, CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date
          FROM transfer_sums GROUP BY client_id) AS g
      ON s.client_id = g.client_id
),
daily_network AS (
    SELECT g.client_id, g.log_date, g.folding_slot, g.network_direction,
        COALESCE(t.mib, 0.0) AS total_usage_mib
    FROM transfer_grid AS g LEFT JOIN transfer_sums AS t
      ON g.client_id = t.client_id AND g.folding_slot = t.folding_slot
     AND g.network_direction = t.network_direction AND g.log_date = t.log_date
),
gpu_devices AS (
    SELECT DISTINCT client_id, regexp_extract(t1, '\d+') AS gpu_number, substr(t6, 3) AS gpu_name
    FROM clean WHERE regexp_matches(t1, 'GPU \d')
),
gpu_bindings AS (
    SELECT b.client_id, b.folding_slot, b.gpu_number, d.gpu_name
    FROM (SELECT DISTINCT client_id, regexp_extract(t1, '\d+') AS folding_slot, t3 AS gpu_number
          FROM clean WHERE contains(t2, 'READY gpu')) AS b
    LEFT JOIN gpu_devices AS d ON b.client_id = d.client_id AND b.gpu_number = d.gpu_number
),
slot_cpus AS (
    SELECT DISTINCT client_id, folding_slot, trim(t5) AS cpu_name
    FROM work_units
    WHERE trim(t4) = 'CPU' AND NOT contains(trim(t5), '0x00000000000000000000000000000000')
),
slot_hardware AS (
    SELECT c.client_id, c.folding_slot, c.cpu_name, b.gpu_number, b.gpu_name,
        COALESCE(b.gpu_name, c.cpu_name) AS processor_name,
        CASE WHEN b.gpu_name IS NOT NULL THEN 'GPU' ELSE 'CPU' END AS processor_type
    FROM slot_cpus AS c LEFT JOIN gpu_bindings AS b
      ON c.client_id = b.client_id AND c.folding_slot = b.folding_slot
),
diagnostics AS (
    SELECT client_id, log_file_name, line_no, log_date, log_timestamp, t1 AS debug_level,
        t2 AS work_unit, t3 AS folding_slot, message
    FROM clean WHERE t1 IN ('WARNING', 'ERROR')
)
"""


def _q(body: str) -> str:
    return "WITH" + _CLEAN + body


ARCHIVE_CLEAN_LINES = _q(
    """
SELECT client_id, log_file_name, line_no, message, log_date, log_time, log_timestamp,
    lagged_time_diff, is_date_rollover, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11, t12, t13
FROM clean
"""
)

KEPT_ARCHIVE_LINES = """
SELECT DISTINCT client_id, log_file_name, line_no, message
FROM log_lines WHERE message <> '' AND NOT starts_with(message, '*')
"""

MANIFEST_LINES = r"""
WITH kept AS (
    SELECT DISTINCT client_id, log_file_name, line_no, message
    FROM log_lines WHERE message <> '' AND NOT starts_with(message, '*')
), firsts AS (
    SELECT client_id, log_file_name, min(received_at) AS first_received_at
    FROM log_files GROUP BY ALL
)
SELECT k.client_id, k.log_file_name, k.line_no, k.message,
    CASE WHEN length(regexp_extract(k.log_file_name, '\d+')) >= 8
         THEN CAST(try_strptime(substr(regexp_extract(k.log_file_name, '\d+'), 1, 8), '%Y%m%d') AS DATE)
    END AS log_date,
    f.first_received_at
FROM kept AS k JOIN firsts AS f ON k.client_id = f.client_id AND k.log_file_name = f.log_file_name
"""

DATED_TXT_LINES = r"""
SELECT DISTINCT client_id, log_file_name, line_no, message,
    CASE WHEN length(regexp_extract(log_file_name, '\d+')) >= 8
         THEN CAST(try_strptime(substr(regexp_extract(log_file_name, '\d+'), 1, 8), '%Y%m%d') AS DATE)
    END AS log_date
FROM log_lines
WHERE message <> '' AND NOT starts_with(message, '*') AND ends_with(log_file_name, '.txt')
"""

CLIENT_ROW_INDEX = """
WITH kept AS (
    SELECT DISTINCT client_id, log_file_name, line_no
    FROM log_lines WHERE message <> '' AND NOT starts_with(message, '*')
)
SELECT client_id, log_file_name, line_no,
    row_number() OVER (PARTITION BY client_id ORDER BY log_file_name, line_no) AS log_row_index
FROM kept
"""

PARSED_TIMES = _q(
    """
SELECT client_id, log_file_name, line_no, file_date AS log_date, log_time, message, raw_timestamp
FROM timed
"""
)

ROLLOVER_DATES = _q(
    """
SELECT client_id, log_file_name, line_no, lagged_time_diff, is_date_rollover, log_date, log_timestamp
FROM clean
"""
)

LINE_TOKENS = _q(
    """
SELECT client_id, log_file_name, line_no, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11, t12, t13
FROM clean
"""
)

WORK_UNIT_LINES = _q("SELECT * FROM work_units")

DIAGNOSTIC_LINES = _q("SELECT * FROM diagnostics")

CREDIT_EVENTS = _q("SELECT * FROM credit_events")

TRANSFER_EVENTS = _q("SELECT * EXCLUDE (t3) FROM transfer_events")

CONNECTION_EVENTS = _q("SELECT * FROM connection_events")

PROGRESS_STEPS = _q("SELECT * FROM progress_steps")

RUN_SEGMENTS = _q(
    """
SELECT client_id, log_file_name, line_no, log_date, log_timestamp, folding_slot, work_unit, core,
    progress_message, end_flag, work_id
FROM runs
"""
)

STEP_DURATIONS = _q(
    """
SELECT client_id, log_file_name, line_no, log_date, log_timestamp, folding_slot, work_unit, work_id,
    end_flag, previous_step_timestamp, step_time_diff
FROM step_durations
"""
)

PROCESSING_HOURS = _q("SELECT * FROM processing_time")

RUN_TOTALS = _q(
    """
SELECT client_id, work_id, any_value(folding_slot) AS folding_slot, any_value(work_unit) AS work_unit,
    min(log_timestamp) AS first_step_at, max(log_timestamp) AS last_step_at,
    count(*) AS n_steps, bool_or(end_flag) AS ended,
    COALESCE(sum(step_time_diff), 0) / 3600.0 AS processing_hours
FROM step_durations GROUP BY client_id, work_id
"""
)

DAILY_UPTIME = _q("SELECT * FROM daily_uptime")

TOTAL_UPTIME = _q("SELECT * FROM total_uptime")

UTILISATION = _q("SELECT * FROM utilisation")

IDLE_SHARE = _q(
    """
SELECT client_id,
    CASE WHEN sum(total_log_hours) <> 0
         THEN 100.0 * sum(total_idle_hours) / sum(total_log_hours) END AS idle_percentage
FROM utilisation GROUP BY client_id
"""
)

DAILY_IDLE_TIME = _q("SELECT * FROM daily_idle_time")

DAILY_IDLE_GRID = _q(
    """
SELECT s.client_id, d.log_date, s.folding_slot, i.daily_processing_time,
    u.total_log_duration / 3600.0 AS daily_log_hours, i.daily_idle_time
FROM (SELECT DISTINCT client_id, folding_slot FROM daily_idle_time) AS s
JOIN (SELECT DISTINCT client_id, log_date FROM daily_idle_time) AS d ON s.client_id = d.client_id
LEFT JOIN daily_idle_time AS i
  ON i.client_id = s.client_id AND i.folding_slot = s.folding_slot
 AND i.log_date IS NOT DISTINCT FROM d.log_date
LEFT JOIN daily_uptime AS u ON u.client_id = s.client_id AND u.log_date = d.log_date
"""
)

DAILY_IDLE_TOTALS = _q(
    """
SELECT client_id, log_date, total_daily_idle_time, num_cores,
    avg(total_daily_idle_time) OVER (PARTITION BY client_id) AS mean_daily_idle_time
FROM (SELECT client_id, log_date, sum(daily_idle_time) AS total_daily_idle_time,
          count(DISTINCT folding_slot) AS num_cores
      FROM daily_idle_time GROUP BY client_id, log_date)
"""
)

ACTIVE_CLIENTS_DAILY = _q(
    """
SELECT log_date, count(DISTINCT client_id) AS n_clients,
    count(DISTINCT (client_id, folding_slot)) AS n_slots
FROM work_units WHERE log_date IS NOT NULL GROUP BY log_date
"""
)

SLOT_DAILY_SUMMARY = _q(
    """
SELECT client_id, folding_slot, log_date,
    COALESCE(sum(c), 0) AS credits, COALESCE(sum(p), 0) AS processing_hours,
    COALESCE(sum(d), 0) AS download_mib, COALESCE(sum(u), 0) AS upload_mib
FROM (
    SELECT client_id, folding_slot, log_date, credits_attributed AS c, NULL::DOUBLE AS p,
        NULL::DOUBLE AS d, NULL::DOUBLE AS u FROM credit_events
    UNION ALL
    SELECT client_id, folding_slot, log_date, NULL, total_processing_time, NULL, NULL
    FROM processing_time
    UNION ALL
    SELECT client_id, folding_slot, log_date, NULL, NULL,
        CASE WHEN network_direction = 'download' THEN usage_mib END,
        CASE WHEN network_direction = 'upload' THEN usage_mib END
    FROM transfer_events
)
WHERE log_date IS NOT NULL GROUP BY ALL
"""
)

DAILY_CREDITS = _q(
    """
SELECT client_id, folding_slot, log_date, sum(credits_attributed) AS sum_daily
FROM credit_events GROUP BY ALL
"""
)

_CREDIT_SUMMARY_BODY = """
, daily AS (
    SELECT client_id, folding_slot, log_date, sum(credits_attributed) AS day_sum, count(credits_attributed) AS day_events
    FROM events GROUP BY ALL
), per_slot AS (
    SELECT client_id, folding_slot, sum(day_sum) AS total_credits_attributed,
        avg(day_sum) AS mean_credits_attributed, sum(day_events) AS n_events
    FROM daily GROUP BY ALL
), per_client AS (
    SELECT client_id, min(log_date) AS first_date, max(day_sum) AS peak_daily_credits
    FROM daily GROUP BY ALL
)
SELECT s.client_id, s.folding_slot, s.total_credits_attributed, s.mean_credits_attributed,
    c.first_date, c.peak_daily_credits, s.total_credits_attributed / NULLIF(s.n_events, 0) AS credits_per_wu
FROM per_slot AS s JOIN per_client AS c ON s.client_id = c.client_id
"""

CREDIT_SUMMARY = _q(
    """, events AS (
    SELECT * FROM credit_events
)"""
    + _CREDIT_SUMMARY_BODY
)

CREDIT_SUMMARY_POOLED = _q(
    """, events AS (
    SELECT * REPLACE ('all' AS folding_slot) FROM credit_events
)"""
    + _CREDIT_SUMMARY_BODY
)

CREDIT_DATE_RANGE = _q(
    """
SELECT client_id, min(log_date) AS first_date, max(log_date) AS last_date
FROM credit_events WHERE log_date IS NOT NULL GROUP BY client_id
"""
)

DAILY_CREDIT_SLOPE = _q(
    """
SELECT client_id, folding_slot, count(*) AS n_days,
    CASE WHEN min(x) < max(x) THEN regr_slope(sum_daily, x) END AS slope_per_day
FROM (SELECT client_id, folding_slot, sum(credits_attributed) AS sum_daily,
          CAST(date_diff('day', DATE '1970-01-01', log_date) AS DOUBLE) AS x
      FROM credit_events WHERE log_date IS NOT NULL GROUP BY client_id, folding_slot, log_date)
GROUP BY client_id, folding_slot
"""
)

CREDIT_LEADERBOARD = _q(
    """
SELECT client_id, total_credits, rank FROM (
    SELECT client_id, total_credits, CAST(rank() OVER (ORDER BY total_credits DESC) AS INTEGER) AS rank
    FROM (SELECT client_id, sum(credits_attributed) AS total_credits
          FROM credit_events WHERE credits_attributed IS NOT NULL GROUP BY client_id)
) WHERE rank <= 100
"""
)

CREDITS_PER_HOUR = _q(
    """
SELECT client_id, folding_slot, COALESCE(sum(c), 0) AS total_credits,
    COALESCE(sum(p), 0) AS processing_hours,
    CASE WHEN COALESCE(sum(p), 0) <> 0 THEN COALESCE(sum(c), 0) / sum(p) END AS credits_per_hour
FROM (
    SELECT client_id, folding_slot, credits_attributed AS c, NULL::DOUBLE AS p FROM credit_events
    UNION ALL
    SELECT client_id, folding_slot, NULL, total_processing_time FROM processing_time
) GROUP BY ALL
"""
)

DAILY_NETWORK_USAGE = _q("SELECT * FROM daily_network")

CUMULATIVE_USAGE_BY_SLOT = _q(
    """
SELECT client_id, folding_slot, network_direction, log_date, total_usage_mib,
    sum(total_usage_mib) OVER w AS cumulative_usage_mib,
    sum(total_usage_mib) OVER w / 1024.0 AS cumulative_usage_gib,
    'Folding Slot ' || CAST(TRY_CAST(folding_slot AS INTEGER) AS VARCHAR) AS slot_label
FROM daily_network
WINDOW w AS (PARTITION BY client_id, folding_slot, network_direction ORDER BY log_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)

CUMULATIVE_USAGE_OVERALL = _q(
    """
SELECT client_id, log_date, daily_usage_mib,
    round_even(sum(daily_usage_mib) OVER (PARTITION BY client_id ORDER BY log_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1024.0, 2) AS cumulative_usage_gib,
    round_even(sum(daily_usage_mib) OVER (PARTITION BY client_id) / 1024.0, 2) AS total_usage_gib
FROM (SELECT client_id, log_date, sum(total_usage_mib) AS daily_usage_mib
      FROM daily_network GROUP BY ALL)
"""
)

UPLOADS_BY_SERVER = _q(
    r"""
SELECT NULLIF(regexp_extract(t3, '\d+\.\d+\.\d+\.\d+'), '') AS ip_address, count(*) AS n_uploads,
    COALESCE(sum(usage_mib), 0) AS upload_mib
FROM transfer_events WHERE network_direction = 'upload' GROUP BY 1
"""
)

TOP_SERVERS = _q(
    """
SELECT ip_address, n_connections, n_clients, rank FROM (
    SELECT *, CAST(rank() OVER (ORDER BY n_connections DESC) AS INTEGER) AS rank
    FROM (SELECT ip_address, count(*) AS n_connections, count(DISTINCT client_id) AS n_clients
          FROM connection_events WHERE ip_address IS NOT NULL GROUP BY ip_address)
) WHERE rank <= 20
"""
)

GPU_DEVICES = _q("SELECT * FROM gpu_devices")

GPU_SLOT_BINDINGS = _q("SELECT * FROM gpu_bindings")

SLOT_CPUS = _q("SELECT * FROM slot_cpus")

SLOT_HARDWARE = _q("SELECT * FROM slot_hardware")

GPU_INVENTORY = _q(
    """
SELECT processor_name, count(DISTINCT client_id) AS n_clients,
    count(DISTINCT (client_id, folding_slot)) AS n_slots
FROM slot_hardware WHERE processor_type = 'GPU' GROUP BY processor_name
"""
)

HARDWARE_CHANGES = _q(
    """
SELECT client_id, folding_slot, count(*) AS n_variants,
    list_sort(list_distinct(list(processor_name))) AS processor_names
FROM slot_hardware GROUP BY client_id, folding_slot HAVING count(*) > 1
"""
)

LATEST_CREDITED_RUNS = _q(
    """
, per_label AS (
    SELECT client_id, folding_slot, work_unit,
        max(CASE WHEN contains(t3, 'Started FahCore on PID') THEN log_timestamp END) AS work_start,
        arg_max(log_timestamp, (log_timestamp, log_file_name, line_no))
            FILTER (WHERE contains(t3, 'Final') AND log_timestamp IS NOT NULL) AS work_end,
        arg_max(TRY_CAST(regexp_extract(t3, '\\d+') AS DOUBLE), (log_timestamp, log_file_name, line_no))
            FILTER (WHERE contains(t3, 'Final') AND log_timestamp IS NOT NULL) AS latest_credits_attributed
    FROM work_units GROUP BY ALL
), timed_runs AS (
    SELECT client_id, folding_slot, work_unit, work_start, work_end,
        date_diff('second', work_start, work_end) / 3600.0 AS latest_work_duration,
        latest_credits_attributed
    FROM per_label
    WHERE work_start IS NOT NULL AND work_end IS NOT NULL
      AND date_diff('second', work_start, work_end) > 0
)
SELECT * EXCLUDE (last_end) FROM (
    SELECT *, max(work_end) OVER (PARTITION BY client_id, folding_slot) AS last_end FROM timed_runs
) WHERE work_end = last_end
"""
)

DIAGNOSTICS_DAILY = _q(
    """
SELECT client_id, log_date, debug_level, count(*) AS n FROM diagnostics GROUP BY ALL
"""
)

REPEATED_DELIVERIES = """
SELECT client_id, log_file_name, count(*) AS n_deliveries, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM log_files GROUP BY client_id, log_file_name HAVING count(*) > 1
"""

LATE_DELIVERIES = r"""
WITH files AS (
    SELECT client_id, log_file_name, min(received_at) AS first_received_at,
        try_strptime(regexp_extract(log_file_name, '^log-(\d{8}-\d{6})', 1), '%Y%m%d-%H%M%S') AS name_time
    FROM log_files GROUP BY client_id, log_file_name
), dated AS (SELECT * FROM files WHERE name_time IS NOT NULL)
SELECT a.client_id, a.log_file_name, a.first_received_at,
    date_diff('second', min(b.first_received_at), a.first_received_at) AS lateness_seconds
FROM dated AS a JOIN dated AS b
  ON a.client_id = b.client_id AND b.name_time > a.name_time
 AND b.first_received_at < a.first_received_at
GROUP BY a.client_id, a.log_file_name, a.first_received_at
"""

MANIFEST_GAPS = """
WITH listed AS (SELECT DISTINCT client_id, log_file_name FROM log_files),
delivered AS (SELECT DISTINCT client_id, log_file_name FROM log_lines)
SELECT client_id, log_file_name, 'no_lines' AS issue FROM listed
WHERE NOT EXISTS (SELECT 1 FROM delivered AS d
                  WHERE d.client_id = listed.client_id AND d.log_file_name = listed.log_file_name)
UNION ALL
SELECT client_id, log_file_name, 'not_listed' AS issue FROM delivered
WHERE NOT EXISTS (SELECT 1 FROM listed AS l
                  WHERE l.client_id = delivered.client_id AND l.log_file_name = delivered.log_file_name)
"""

_FILE_QUALITY = """
, all_lines AS (
    SELECT client_id, log_file_name, count(DISTINCT line_no) AS n_lines FROM log_lines GROUP BY ALL
), kept_all AS (
    SELECT client_id, log_file_name, count(*) AS n_kept FROM (
        SELECT DISTINCT client_id, log_file_name, line_no FROM log_lines
        WHERE message <> '' AND NOT starts_with(message, '*')) GROUP BY ALL
), cleaned AS (
    SELECT client_id, log_file_name, count(*) FILTER (WHERE log_timestamp IS NULL) AS n_bad_time,
        max(is_date_rollover) AS n_rollovers, min(log_timestamp) AS first_timestamp,
        max(log_timestamp) AS last_timestamp
    FROM clean GROUP BY ALL
), audit AS (
    SELECT a.client_id, a.log_file_name, a.n_lines, COALESCE(k.n_kept, 0) AS n_kept,
        COALESCE(c.n_bad_time, 0) AS n_bad_time, CAST(COALESCE(c.n_rollovers, 0) AS INTEGER) AS n_rollovers,
        c.first_timestamp, c.last_timestamp
    FROM all_lines AS a
    LEFT JOIN kept_all AS k ON a.client_id = k.client_id AND a.log_file_name = k.log_file_name
    LEFT JOIN cleaned AS c ON a.client_id = c.client_id AND a.log_file_name = c.log_file_name
)
"""

FILE_QUALITY = _q(_FILE_QUALITY + "SELECT * FROM audit")

OVERLAPPING_FILE_PAIRS = _q(
    _FILE_QUALITY
    + """
, ranged AS (
    SELECT * FROM audit WHERE first_timestamp IS NOT NULL AND last_timestamp IS NOT NULL
)
SELECT r.client_id, r.n_files, COALESCE(p.n_pairs, 0) AS n_overlapping_pairs
FROM (SELECT client_id, count(*) AS n_files FROM ranged GROUP BY client_id) AS r
LEFT JOIN (
    SELECT a.client_id, count(*) AS n_pairs
    FROM ranged AS a JOIN ranged AS b
      ON a.client_id = b.client_id AND a.log_file_name < b.log_file_name
     AND a.first_timestamp < b.last_timestamp AND b.first_timestamp < a.last_timestamp
    GROUP BY a.client_id
) AS p ON r.client_id = p.client_id
"""
)

_LIVE = r"""
newest AS (
    SELECT client_id, max(captured_at) AS captured_at FROM live_lines GROUP BY client_id
),
capture AS (
    SELECT DISTINCT l.client_id, l.line_no, l.message
    FROM live_lines AS l JOIN newest AS n ON l.client_id = n.client_id AND l.captured_at = n.captured_at
),
banner AS (
    SELECT client_id,
        CAST(try_strptime(NULLIF(arg_min(regexp_extract(message, '\d{4}-\d{2}-\d{2}'), line_no), ''), '%Y-%m-%d') AS DATE) AS file_date
    FROM capture WHERE contains(message, ' Log Started') GROUP BY client_id
),
lkept AS (
    SELECT c.client_id, 'log.txt' AS log_file_name, c.line_no, c.message, b.file_date
    FROM capture AS c LEFT JOIN banner AS b ON c.client_id = b.client_id
    WHERE c.message <> '' AND NOT starts_with(c.message, '*')
),
lparsed AS (
    SELECT client_id, log_file_name, line_no, substr(message, 1, 8) AS log_time,
        trim(substr(message, 10, 9991), ' ' || chr(9) || chr(13) || chr(10)) AS message, file_date
    FROM lkept
),
ltimed AS (
    SELECT *,
        CASE WHEN regexp_full_match(log_time, '\d\d:\d\d:\d\d')
              AND TRY_CAST(substr(log_time, 1, 2) AS INTEGER) < 24
              AND TRY_CAST(substr(log_time, 4, 2) AS INTEGER) < 60
              AND TRY_CAST(substr(log_time, 7, 2) AS INTEGER) < 60
             THEN file_date + TRY_CAST(log_time AS TIME) END AS raw_timestamp
    FROM lparsed
),
llagged AS (
    SELECT *, date_diff('second', last_value(raw_timestamp IGNORE NULLS) OVER (
            PARTITION BY client_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), raw_timestamp) AS lagged_time_diff
    FROM ltimed
),
lrolled AS (
    SELECT *, CAST(sum(CASE WHEN lagged_time_diff < 0 THEN 1 ELSE 0 END) OVER (
            PARTITION BY client_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS is_date_rollover
    FROM llagged
),
live_clean AS (
    SELECT client_id, log_file_name, line_no, message,
        CAST(file_date + is_date_rollover AS DATE) AS log_date, log_time,
        raw_timestamp + to_days(is_date_rollover) AS log_timestamp,
        lagged_time_diff, is_date_rollover,
        string_split(message, ':')[1] AS t1, string_split(message, ':')[2] AS t2,
        string_split(message, ':')[3] AS t3, string_split(message, ':')[4] AS t4,
        string_split(message, ':')[5] AS t5, string_split(message, ':')[6] AS t6,
        string_split(message, ':')[7] AS t7, string_split(message, ':')[8] AS t8,
        string_split(message, ':')[9] AS t9, string_split(message, ':')[10] AS t10,
        string_split(message, ':')[11] AS t11, string_split(message, ':')[12] AS t12,
        string_split(message, ':')[13] AS t13
    FROM lrolled
)
"""

LIVE_CLEAN_LINES = "WITH" + _LIVE + "SELECT * FROM live_clean"

LIVE_AND_ARCHIVE_LINES = (
    "WITH"
    + _CLEAN
    + ","
    + _LIVE
    + """
SELECT client_id, log_file_name, line_no, message, log_date, log_time, log_timestamp,
    lagged_time_diff, is_date_rollover, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11, t12, t13
FROM clean
UNION ALL
SELECT * FROM live_clean
"""
)


def _slot_status(source: str) -> str:
    """Slot status over a clean-line CTE named ``source``."""
    return rf"""
, s_clean AS (SELECT * FROM {source}),
s_units AS (
    SELECT client_id, log_file_name, line_no, log_timestamp, substr(t2, 3) AS folding_slot, t3, t4, t5
    FROM s_clean WHERE regexp_matches(t2, 'FS\d')
),
s_devices AS (
    SELECT DISTINCT client_id, regexp_extract(t1, '\d+') AS gpu_number, substr(t6, 3) AS gpu_name
    FROM s_clean WHERE regexp_matches(t1, 'GPU \d')
),
s_bindings AS (
    SELECT b.client_id, b.folding_slot, b.gpu_number, d.gpu_name
    FROM (SELECT DISTINCT client_id, regexp_extract(t1, '\d+') AS folding_slot, t3 AS gpu_number
          FROM s_clean WHERE contains(t2, 'READY gpu')) AS b
    LEFT JOIN s_devices AS d ON b.client_id = d.client_id AND b.gpu_number = d.gpu_number
),
s_cpus AS (
    SELECT DISTINCT client_id, folding_slot, trim(t5) AS cpu_name FROM s_units
    WHERE trim(t4) = 'CPU' AND NOT contains(trim(t5), '0x00000000000000000000000000000000')
),
s_hardware AS (
    SELECT c.client_id, c.folding_slot, c.cpu_name, b.gpu_number, b.gpu_name,
        COALESCE(b.gpu_name, c.cpu_name) AS processor_name,
        CASE WHEN b.gpu_name IS NOT NULL THEN 'GPU' ELSE 'CPU' END AS processor_type
    FROM s_cpus AS c LEFT JOIN s_bindings AS b
      ON c.client_id = b.client_id AND c.folding_slot = b.folding_slot
),
s_progress AS (
    SELECT client_id, folding_slot,
        arg_max(TRY_CAST(string_split_regex(t4, '[(%]')[2] AS DOUBLE), (log_timestamp, log_file_name, line_no))
            FILTER (WHERE contains(t4, 'Completed') AND log_timestamp IS NOT NULL) AS slot_progress,
        max(log_timestamp) FILTER (WHERE contains(t4, 'Completed')) AS progress_timestamp,
        max(log_timestamp) FILTER (WHERE contains(t3, 'Started FahCore on PID')) AS work_start
    FROM s_units GROUP BY ALL
)
SELECT h.client_id, h.folding_slot, h.cpu_name, h.gpu_number, h.gpu_name, h.processor_name,
    h.processor_type, p.slot_progress, p.progress_timestamp, p.work_start
FROM s_hardware AS h LEFT JOIN s_progress AS p
  ON h.client_id = p.client_id AND h.folding_slot = p.folding_slot
"""


SLOT_STATUS_LIVE_AND_ARCHIVE = (
    "WITH"
    + _CLEAN
    + ","
    + _LIVE
    + """, both_clean AS (
    SELECT client_id, log_file_name, line_no, message, log_date, log_time, log_timestamp,
        lagged_time_diff, is_date_rollover, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11, t12, t13
    FROM clean
    UNION ALL
    SELECT * FROM live_clean
)"""
    + _slot_status("both_clean")
)

CONNECTIONS_WITH_PROVIDER = _q(
    """
, lookup AS (
    SELECT ip_address,
        CASE WHEN json_valid(response_json) AND json_type(response_json) = 'OBJECT'
             THEN response_json END AS js
    FROM ip_responses
)
SELECT c.client_id, c.log_file_name, c.line_no, c.log_date, c.log_timestamp, c.folding_slot,
    c.work_unit, c.ip_address,
    js ->> '$.status' AS status, js ->> '$.isp' AS isp, js ->> '$.org' AS org,
    js ->> '$.country' AS country, js ->> '$.city' AS city, js ->> '$.as' AS as_name
FROM connection_events AS c LEFT JOIN lookup AS l ON c.ip_address = l.ip_address
"""
)

PROVIDER_COUNTS = _q(
    """
, lookup AS (
    SELECT ip_address,
        CASE WHEN json_valid(response_json) AND json_type(response_json) = 'OBJECT'
             THEN response_json END AS js
    FROM ip_responses
)
SELECT js ->> '$.isp' AS isp, js ->> '$.org' AS org, count(*) AS n
FROM connection_events AS c LEFT JOIN lookup AS l ON c.ip_address = l.ip_address
GROUP BY ALL
"""
)

NEWEST_CLIENT_CLEAN_LINES = _q(
    """
, newest_client AS (
    SELECT arg_max(client_id, (received_at, client_id)) AS client_id FROM log_files
)
SELECT client_id, log_file_name, line_no, message, log_date, log_time, log_timestamp,
    lagged_time_diff, is_date_rollover, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11, t12, t13
FROM clean WHERE client_id = (SELECT client_id FROM newest_client)
"""
)

FILE_CLOCK_OFFSETS = r"""
WITH banners AS (
    SELECT client_id, log_file_name,
        arg_min(NULLIF(regexp_extract(message, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}'), ''), line_no) AS b
    FROM log_lines WHERE contains(message, ' Log Started') GROUP BY ALL
), listed AS (SELECT DISTINCT client_id, log_file_name FROM log_files)
SELECT l.client_id, l.log_file_name,
    try_strptime(regexp_extract(l.log_file_name, '^log-(\d{8}-\d{6})', 1), '%Y%m%d-%H%M%S') AS name_time,
    TRY_CAST(replace(b.b, 'T', ' ') AS TIMESTAMP) AS banner_time,
    date_diff('minute', TRY_CAST(replace(b.b, 'T', ' ') AS TIMESTAMP),
        try_strptime(regexp_extract(l.log_file_name, '^log-(\d{8}-\d{6})', 1), '%Y%m%d-%H%M%S')) AS offset_minutes
FROM listed AS l JOIN banners AS b ON l.client_id = b.client_id AND l.log_file_name = b.log_file_name
"""

LONG_STEP_GAPS = _q(
    """
SELECT client_id, folding_slot, work_unit, work_id, previous_step_timestamp AS gap_start,
    log_timestamp AS gap_end, date_diff('second', previous_step_timestamp, log_timestamp) AS gap_seconds,
    log_file_name, line_no
FROM steps WHERE date_diff('second', previous_step_timestamp, log_timestamp) > 1000
"""
)

PROGRESS_RESETS = _q(
    """
, pct AS (
    SELECT *, TRY_CAST(string_split_regex(progress_message, '[(%]')[2] AS DOUBLE) AS progress_percent
    FROM runs
), lagged_pct AS (
    SELECT *, lag(progress_percent) OVER (
        PARTITION BY client_id, work_id
        ORDER BY log_timestamp ASC NULLS LAST, log_file_name, line_no) AS previous_progress_percent
    FROM pct
)
SELECT client_id, folding_slot, work_unit, work_id, log_file_name, line_no, log_timestamp,
    previous_progress_percent, progress_percent
FROM lagged_pct WHERE progress_percent < previous_progress_percent
"""
)

# Reports on machines, projects, servers and days -------------------------------------------------

# Clean lines where the client id also names the machine of the file, after a separator.
_BY_MACHINE = _CLEAN.replace(
    "SELECT DISTINCT l.client_id, l.log_file_name, l.line_no, l.message",
    "SELECT DISTINCT l.client_id || chr(1) || COALESCE(m.machine_id, '') AS client_id, l.log_file_name, l.line_no, l.message",
).replace(
    "WHERE l.message <> ''",
    "LEFT JOIN file_machines AS m ON l.client_id = m.client_id AND l.log_file_name = m.log_file_name\n    WHERE l.message <> ''",
)
# Clean lines with each client's newest live capture as one more file.
_WITH_LIVE = _CLEAN.replace("\nclean AS (", "\narchived AS (").replace(
    "\nwork_units AS (",
    _LIVE
    + """, clean AS (
    SELECT client_id, log_file_name, line_no, message, log_date, log_time, log_timestamp,
        lagged_time_diff, is_date_rollover, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10, t11, t12, t13
    FROM archived UNION ALL SELECT * FROM live_clean
),
work_units AS (""",
)

STEPS_PER_HOUR_BY_CORE = _q(
    r"""
, counted AS (
    SELECT *, TRY_CAST(regexp_extract(progress_message, 'Completed (\d+) out of (\d+) steps', 1) AS BIGINT) AS done,
        TRY_CAST(regexp_extract(progress_message, 'Completed (\d+) out of (\d+) steps', 2) AS BIGINT) AS goal
    FROM progress_steps
),
pairs AS (
    SELECT core, done, goal, log_timestamp, lag(core) OVER w AS core0, lag(done) OVER w AS done0,
        lag(goal) OVER w AS goal0, date_diff('second', lag(log_timestamp) OVER w, log_timestamp) AS seconds
    FROM counted WHERE done IS NOT NULL AND goal IS NOT NULL
    WINDOW w AS (PARTITION BY client_id, folding_slot, work_unit ORDER BY log_file_name, line_no)
)
SELECT core, CAST(sum(done - done0) AS BIGINT) AS completed_steps, sum(seconds) / 3600.0 AS processing_hours,
    sum(done - done0) / NULLIF(sum(seconds) / 3600.0, 0) AS steps_per_hour
FROM pairs WHERE core = core0 AND goal = goal0 AND done >= done0 AND seconds BETWEEN 0 AND 1000
GROUP BY core
"""
)

REMAINING_HOURS = (
    "WITH"
    + _LIVE
    + r""", starts AS (
    SELECT client_id, substr(t2, 3) AS folding_slot, t1 AS work_unit, log_timestamp AS work_start, line_no AS from_line
    FROM live_clean WHERE regexp_matches(t2, 'FS\d') AND contains(t3, 'Started FahCore on PID')
    QUALIFY row_number() OVER (PARTITION BY client_id, folding_slot ORDER BY line_no DESC) = 1
),
steps AS (
    SELECT s.client_id, s.folding_slot, l.line_no, l.log_timestamp,
        TRY_CAST(string_split_regex(l.t4, '[(%]')[2] AS DOUBLE) AS pct
    FROM starts AS s JOIN live_clean AS l ON l.client_id = s.client_id AND substr(l.t2, 3) = s.folding_slot
        AND l.t1 = s.work_unit AND l.line_no > s.from_line
    WHERE starts_with(l.t3, '0x') AND contains(l.t4, 'Completed')
),
ends AS (
    SELECT client_id, folding_slot, arg_min(struct_pack(pct, t := log_timestamp), line_no) AS a,
        arg_max(struct_pack(pct, t := log_timestamp), line_no) AS b
    FROM steps GROUP BY ALL
)
SELECT s.client_id, s.folding_slot, s.work_unit, s.work_start, b.pct AS slot_progress, b.t AS progress_timestamp,
    CASE WHEN b.pct = 100 THEN 0.0 WHEN b.pct > a.pct AND b.t > a.t
         THEN (100 - b.pct) / ((b.pct - a.pct) / (date_diff('second', a.t, b.t) / 3600.0)) END AS remaining_hours
FROM starts AS s LEFT JOIN ends AS e ON s.client_id = e.client_id AND s.folding_slot = e.folding_slot
"""
)

SERVER_SPEEDS = _q(
    r"""
, placed AS (
    SELECT t.*,
        (SELECT arg_max(struct_pack(ip := c.ip_address), c.line_no) FROM connection_events AS c
         WHERE c.client_id = t.client_id AND c.log_file_name = t.log_file_name AND c.folding_slot = t.folding_slot
           AND c.work_unit = t.work_unit AND c.line_no < t.line_no).ip AS ip_address,
        (SELECT min(n.line_no) FROM transfer_events AS n
         WHERE n.client_id = t.client_id AND n.log_file_name = t.log_file_name AND n.folding_slot = t.folding_slot
           AND n.work_unit = t.work_unit AND n.line_no > t.line_no
           AND n.network_direction = t.network_direction) AS next_line
    FROM transfer_events AS t
),
completed AS (
    SELECT p.client_id, p.log_file_name, p.line_no, p.network_direction, min(w.line_no) AS done_line, arg_min(struct_pack(t := w.log_timestamp), w.line_no).t AS done_at
    FROM placed AS p JOIN work_units AS w ON w.client_id = p.client_id AND w.log_file_name = p.log_file_name
        AND w.folding_slot = p.folding_slot AND w.work_unit = p.work_unit AND w.line_no > p.line_no
        AND (p.next_line IS NULL OR w.line_no < p.next_line)
        AND contains(w.t3, CASE p.network_direction WHEN 'download' THEN 'Download complete' ELSE 'Upload complete' END)
    GROUP BY ALL
),
moved AS (
    SELECT p.*, c.done_line, date_diff('second', p.log_timestamp, c.done_at) AS seconds
    FROM placed AS p LEFT JOIN completed AS c
      ON p.client_id = c.client_id AND p.log_file_name = c.log_file_name AND p.line_no = c.line_no
     AND p.network_direction = c.network_direction
),
speeds AS (
    SELECT ip_address, network_direction, count(*) AS n_transfers, count(done_line) AS n_completed,
        sum(usage_mib) FILTER (WHERE seconds >= 0 AND usage_mib IS NOT NULL)
            / NULLIF(sum(seconds) FILTER (WHERE seconds >= 0 AND usage_mib IS NOT NULL), 0) AS mib_per_second
    FROM moved GROUP BY ALL
)
SELECT s.ip_address, s.network_direction,
    CASE WHEN json_valid(r.response_json) AND json_type(r.response_json) = 'OBJECT' THEN r.response_json ->> '$.isp' END AS isp,
    s.n_transfers, s.n_completed, s.mib_per_second
FROM speeds AS s LEFT JOIN ip_responses AS r ON s.ip_address = r.ip_address
"""
)

CLIENT_DAYS = (
    "WITH"
    + _WITH_LIVE
    + """, days AS (
    SELECT client_id, CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date
    FROM clean GROUP BY client_id
),
c AS (SELECT client_id, log_date, sum(credits_attributed) AS credits FROM credit_events GROUP BY ALL),
t AS (
    SELECT client_id, log_date, sum(usage_mib) FILTER (WHERE network_direction = 'download') AS down,
        sum(usage_mib) FILTER (WHERE network_direction = 'upload') AS up
    FROM transfer_events GROUP BY ALL
),
p AS (
    SELECT client_id, log_date, sum(total_processing_time) AS hours, count(DISTINCT folding_slot) AS n
    FROM processing_time GROUP BY ALL
),
filled AS (
    SELECT d.client_id, d.log_date, COALESCE(c.credits, 0) AS credits, COALESCE(t.down, 0) AS download_mib,
        COALESCE(t.up, 0) AS upload_mib, COALESCE(u.total_log_duration / 3600.0, 0) AS log_hours,
        COALESCE(p.hours, 0) AS processing_hours, COALESCE(p.n, 0) AS n_slots
    FROM days AS d LEFT JOIN c USING (client_id, log_date) LEFT JOIN t USING (client_id, log_date)
    LEFT JOIN daily_uptime AS u USING (client_id, log_date) LEFT JOIN p USING (client_id, log_date)
)
SELECT *, n_slots * log_hours - processing_hours AS idle_hours FROM filled
"""
)

MACHINE_TOTALS = (
    "WITH"
    + _BY_MACHINE
    + """, idle AS (
    SELECT client_id, sum(total_active_hours) AS active,
        100.0 * sum(total_idle_hours) / NULLIF(sum(total_log_hours), 0) AS idle_percentage
    FROM utilisation GROUP BY ALL
)
SELECT split_part(f.client_id, chr(1), 1) AS client_id, NULLIF(split_part(f.client_id, chr(1), 2), '') AS machine_id,
    f.n_files, COALESCE(c.credits, 0) AS total_credits, COALESCE(t.total_hours, 0) AS total_log_hours,
    COALESCE(i.active, 0) AS total_active_hours, i.idle_percentage
FROM (SELECT client_id, count(DISTINCT log_file_name) AS n_files FROM clean GROUP BY ALL) AS f
LEFT JOIN (SELECT client_id, sum(credits_attributed) AS credits FROM credit_events GROUP BY ALL) AS c USING (client_id)
LEFT JOIN total_uptime AS t USING (client_id) LEFT JOIN idle AS i USING (client_id)
"""
)

ABANDONED_RUNS = (
    "WITH"
    + _BY_MACHINE
    + r""", s AS (
    SELECT *, contains(progress_message, '100%)') AS ended,
        TRY_CAST(string_split_regex(progress_message, '[(%]')[2] AS DOUBLE) AS pct
    FROM progress_steps
),
begun AS (
    SELECT *, CASE WHEN lag(ended) OVER w OR lag(ended) OVER w IS NULL OR COALESCE(pct < lag(pct) OVER w, FALSE) THEN 1 ELSE 0 END AS begins,
        date_diff('second', lag(log_timestamp) OVER w, log_timestamp) AS gap
    FROM s WINDOW w AS (PARTITION BY client_id, folding_slot, work_unit ORDER BY log_file_name, line_no)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY client_id, folding_slot, work_unit ORDER BY log_file_name, line_no) AS run
    FROM begun
),
slot_lines AS (
    SELECT client_id, folding_slot, log_file_name, line_no, FALSE AS error FROM s
    UNION ALL
    SELECT client_id, substr(folding_slot, 3), log_file_name, line_no, TRUE FROM diagnostics
    WHERE debug_level = 'ERROR' AND starts_with(folding_slot, 'FS')
),
followed AS (
    SELECT *, lead(error) OVER (PARTITION BY client_id, folding_slot ORDER BY log_file_name, line_no) AS failed FROM slot_lines
),
per_run AS (
    SELECT n.client_id, n.folding_slot, n.work_unit, n.run, bool_or(n.ended) AS ended,
        arg_max(COALESCE(f.failed, FALSE), (n.log_file_name, n.line_no)) AS failed,
        sum(CASE WHEN begins = 0 AND gap BETWEEN 0 AND 1000 THEN gap ELSE 0 END) AS seconds
    FROM numbered AS n JOIN followed AS f ON n.client_id = f.client_id AND n.log_file_name = f.log_file_name
        AND n.line_no = f.line_no AND NOT f.error
    GROUP BY ALL
)
SELECT split_part(client_id, chr(1), 1) AS client_id, folding_slot, count(*) AS n_runs,
    count(*) FILTER (WHERE failed AND NOT ended) AS n_abandoned,
    COALESCE(sum(seconds) FILTER (WHERE failed AND NOT ended), 0) / 3600.0 AS lost_hours
FROM per_run GROUP BY ALL
"""
)

PROJECT_TOTALS = (
    "WITH"
    + _BY_MACHINE
    + r""", marked AS (
    SELECT *,
        last_value(CASE WHEN starts_with(t3, '0x') AND t4 = 'Project'
            THEN struct_pack(p := TRY_CAST(regexp_extract(t5, '\d+') AS BIGINT)) END IGNORE NULLS) OVER w AS named,
        last_value(CASE WHEN contains(t3, 'Downloading') THEN struct_pack(t := log_timestamp) END IGNORE NULLS) OVER w AS fetched
    FROM work_units
    WINDOW w AS (PARTITION BY client_id, folding_slot, work_unit ORDER BY log_file_name, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
results AS (
    SELECT named.p AS project, date_diff('second', fetched.t, log_timestamp) AS seconds,
        TRY_CAST(regexp_extract(t3, '\d+') AS DOUBLE) AS credits
    FROM marked WHERE contains(t3, 'Final')
)
SELECT project, count(*) AS n_results, COALESCE(sum(credits), 0) AS total_credits,
    median(seconds) FILTER (WHERE seconds >= 0) / 3600.0 AS median_turnaround_hours
FROM results GROUP BY ALL
"""
)

# The processor of every slot by the lines of one file, and the credits and step times to count toward it.
_PROCESSORS = r""", file_gpus AS (
    SELECT b.client_id, b.log_file_name, regexp_extract(b.t1, '\d+') AS folding_slot, substr(d.t6, 3) AS name
    FROM clean AS b JOIN clean AS d ON b.client_id = d.client_id AND b.log_file_name = d.log_file_name
        AND regexp_matches(d.t1, 'GPU \d') AND regexp_extract(d.t1, '\d+') = b.t3
    WHERE contains(b.t2, 'READY gpu')
),
file_cpus AS (
    SELECT client_id, log_file_name, folding_slot, trim(t5) AS name FROM work_units
    WHERE trim(t4) = 'CPU' AND NOT contains(trim(t5), '0x00000000000000000000000000000000')
),
found AS (
    SELECT client_id, log_file_name, folding_slot, count(DISTINCT name) FILTER (WHERE gpu) AS gpus,
        count(DISTINCT name) FILTER (WHERE NOT gpu) AS cpus, max(name) FILTER (WHERE gpu) AS gpu_name,
        max(name) FILTER (WHERE NOT gpu) AS cpu_name
    FROM (SELECT *, TRUE AS gpu FROM file_gpus UNION ALL SELECT *, FALSE FROM file_cpus) GROUP BY ALL
),
processors AS (
    SELECT client_id, log_file_name, folding_slot,
        CASE WHEN gpus = 1 THEN gpu_name WHEN gpus = 0 AND cpus = 1 THEN cpu_name END AS processor_name,
        CASE WHEN gpus = 1 THEN 'GPU' WHEN gpus = 0 AND cpus = 1 THEN 'CPU' END AS processor_type
    FROM found
),
amounts AS (
    SELECT client_id, log_file_name, folding_slot, credits_attributed AS credits, NULL AS seconds FROM credit_events
    UNION ALL
    SELECT client_id, log_file_name, folding_slot, NULL, step_time_diff FROM step_durations
)
"""

PROCESSOR_TOTALS = (
    "WITH"
    + _BY_MACHINE
    + _PROCESSORS
    + """SELECT processor_name, processor_type, COALESCE(sum(credits), 0) AS total_credits,
    COALESCE(sum(seconds), 0) / 3600.0 AS processing_hours,
    COALESCE(sum(credits), 0) / NULLIF(COALESCE(sum(seconds), 0) / 3600.0, 0) AS credits_per_hour
FROM amounts LEFT JOIN processors USING (client_id, log_file_name, folding_slot) GROUP BY ALL
"""
)

# True times -------------------------------------------------------------------------------------

# Clean lines with the UTC date that core banners give them.
_UTC_STEPS = r""", secs AS (
    SELECT *, CASE WHEN regexp_full_match(log_time, '\d\d:\d\d:\d\d') THEN epoch(TRY_CAST(log_time AS TIME)) END AS sec,
        TRY_CAST(NULLIF(regexp_extract(message, ' Log Started (\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z', 1), '') AS TIMESTAMP) AS started
    FROM clean
),
anchored AS (
    SELECT *, (SELECT min(d) FROM (VALUES (-1), (0), (1)) AS days (d)
            WHERE abs(epoch(CAST(started AS DATE)) + 86400 * d + sec - epoch(started)) <= 60) + CAST(started AS DATE) AS anchor_date,
        last_value(sec IGNORE NULLS) OVER (PARTITION BY client_id, log_file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM secs
),
counted AS (
    SELECT *, CAST(sum(CASE WHEN sec < before - 60 THEN 1 ELSE 0 END) OVER (
            PARTITION BY client_id, log_file_name ORDER BY line_no) AS INTEGER) AS day
    FROM anchored
),
based AS (
    SELECT *, COALESCE(
            last_value(anchor_date - day IGNORE NULLS) OVER (PARTITION BY client_id, log_file_name ORDER BY line_no),
            first_value(anchor_date - day IGNORE NULLS) OVER (PARTITION BY client_id, log_file_name ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS base
    FROM counted
),
utc AS (
    SELECT *, CAST(COALESCE(base + day, log_date) AS DATE) AS utc_date,
        CASE WHEN base IS NULL THEN log_timestamp ELSE CAST(base + day AS TIMESTAMP) + to_seconds(CAST(sec AS BIGINT)) END AS utc_timestamp,
        base IS NOT NULL AS is_anchored
    FROM based
)
"""
_UTC = _WITH_LIVE + _UTC_STEPS

UTC_LINE_TIMES = "WITH" + _UTC + "SELECT client_id, log_file_name, line_no, utc_date, utc_timestamp, is_anchored FROM utc"

HOURS_LOGGED = (
    "WITH"
    + _UTC
    + """, ranges AS (
    SELECT client_id, log_file_name, utc_date, CAST(epoch(min(utc_timestamp)) AS BIGINT) AS first, CAST(epoch(max(utc_timestamp)) AS BIGINT) AS last
    FROM utc WHERE utc_timestamp IS NOT NULL GROUP BY ALL
),
seconds AS (SELECT client_id, unnest(generate_series(first, last - 1)) AS second FROM ranges WHERE last > first),
files AS (SELECT client_id, second, count(*) AS n FROM seconds GROUP BY ALL)
SELECT client_id, date_trunc('hour', make_timestamp(second * 1000000)) AS hour_start, count(*) AS logged_seconds, max(n) AS peak_files
FROM files GROUP BY ALL
"""
)

DIAGNOSTIC_PATTERNS = (
    "WITH"
    + _UTC
    + r""", found AS (
    SELECT t1 AS debug_level, client_id, utc_date, utc_timestamp,
        regexp_replace(regexp_replace(message, '^(WARNING|ERROR):?(WU[0-9]+:)?(FS[0-9]+:)?', ''), '[0-9]+', '#', 'g') AS pattern
    FROM utc WHERE t1 IN ('WARNING', 'ERROR')
),
days AS (SELECT debug_level, pattern, utc_date, count(*) AS n FROM found WHERE utc_date IS NOT NULL GROUP BY ALL),
peaks AS (
    SELECT debug_level, pattern, utc_date AS peak_date, n AS peak_lines FROM days
    QUALIFY row_number() OVER (PARTITION BY debug_level, pattern ORDER BY n DESC, utc_date) = 1
),
totals AS (
    SELECT debug_level, pattern, count(*) AS n_lines, count(DISTINCT client_id) AS n_clients,
        min(utc_timestamp) AS first_seen, max(utc_timestamp) AS last_seen
    FROM found GROUP BY ALL
)
SELECT t.*, p.peak_date, p.peak_lines
FROM totals AS t LEFT JOIN peaks AS p ON t.debug_level = p.debug_level AND t.pattern = p.pattern
"""
)

STALLED_SLOTS = (
    "WITH"
    + _UTC
    + r""", lines AS (
    SELECT client_id, line_no, t1 AS work_unit, substr(t2, 3) AS folding_slot, t3, t4, utc_timestamp
    FROM utc WHERE log_file_name = 'log.txt' AND regexp_matches(t2, 'FS\d')
),
started AS (
    SELECT client_id, folding_slot, line_no AS start_line, work_unit, utc_timestamp AS started_at
    FROM lines WHERE contains(t3, 'Started FahCore on PID')
    QUALIFY row_number() OVER (PARTITION BY client_id, folding_slot ORDER BY line_no DESC) = 1
),
later AS (
    SELECT l.*, starts_with(l.t3, '0x') AND contains(l.t4, 'Completed') AS is_step
    FROM lines AS l JOIN started AS s ON l.client_id = s.client_id AND l.folding_slot = s.folding_slot
     AND l.work_unit = s.work_unit AND l.line_no > s.start_line
),
gaps AS (
    SELECT *, date_diff('second', lag(utc_timestamp) OVER (PARTITION BY client_id, folding_slot ORDER BY line_no), utc_timestamp) AS gap
    FROM later WHERE is_step
),
job_steps AS (
    SELECT client_id, folding_slot, arg_max(struct_pack(at := utc_timestamp), line_no) AS last, max(gap) AS longest_step_seconds
    FROM gaps GROUP BY ALL
),
running AS (
    SELECT s.client_id, s.folding_slot, s.work_unit, CASE WHEN p.last IS NULL THEN s.started_at ELSE p.last.at END AS last_progress_at,
        p.longest_step_seconds, n.captured_at
    FROM started AS s LEFT JOIN job_steps AS p ON s.client_id = p.client_id AND s.folding_slot = p.folding_slot
    JOIN newest AS n ON s.client_id = n.client_id
    WHERE NOT EXISTS (SELECT 1 FROM later AS l WHERE l.client_id = s.client_id AND l.folding_slot = s.folding_slot
        AND (contains(l.t3, 'FahCore returned') OR (l.is_step AND contains(l.t4, '100%)'))))
),
silent AS (SELECT *, CAST(floor(epoch(captured_at) - epoch(last_progress_at)) AS BIGINT) AS silent_seconds FROM running)
SELECT client_id, folding_slot, work_unit, last_progress_at, silent_seconds, longest_step_seconds,
    silent_seconds > 1000 AND silent_seconds > COALESCE(longest_step_seconds, -1) AS stalled
FROM silent
"""
)

# Histories --------------------------------------------------------------------------------------

JOBS = (
    "WITH"
    + _UTC
    + r""", starts AS (SELECT client_id, log_file_name, min(utc_timestamp) AS start FROM utc GROUP BY ALL),
known AS (SELECT client_id, log_file_name, max(machine_id) AS machine_id FROM file_machines GROUP BY ALL),
sole AS (SELECT client_id, CASE WHEN count(DISTINCT machine_id) = 1 THEN max(machine_id) END AS machine_id FROM file_machines GROUP BY ALL),
slot_lines AS (
    SELECT client_id, log_file_name, line_no, utc_timestamp, substr(t2, 3) AS folding_slot, t1 AS work_unit, t3, t4, t5, FALSE AS error
    FROM utc WHERE regexp_matches(t2, 'FS\d')
    UNION ALL
    SELECT client_id, log_file_name, line_no, NULL, substr(t3, 3), t2, '', '', '', TRUE
    FROM utc WHERE t1 = 'ERROR' AND starts_with(t3, 'FS') AND NOT regexp_matches(t2, 'FS\d')
),
placed AS (
    SELECT l.*, COALESCE(k.machine_id, o.machine_id) AS machine_id,
        row_number() OVER (ORDER BY s.start NULLS LAST, l.log_file_name, l.line_no) AS place
    FROM slot_lines AS l JOIN starts AS s ON l.client_id = s.client_id AND l.log_file_name = s.log_file_name
    LEFT JOIN known AS k ON l.client_id = k.client_id AND l.log_file_name = k.log_file_name
    LEFT JOIN sole AS o ON l.client_id = o.client_id
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (WHERE contains(t3, 'Downloading')) OVER (
            PARTITION BY client_id, machine_id, folding_slot, work_unit ORDER BY place) AS BIGINT) AS job_number
    FROM placed
),
jobs AS (
    SELECT client_id, machine_id, folding_slot, work_unit, job_number,
        arg_min(struct_pack(core := t3, project := TRY_CAST(regexp_extract(t5, '\d+') AS BIGINT)), place)
            FILTER (WHERE starts_with(t3, '0x') AND t4 = 'Project') AS named,
        arg_min(struct_pack(t := utc_timestamp), place) FILTER (WHERE contains(t3, 'Downloading')) AS fetched,
        arg_min(struct_pack(t := utc_timestamp), place) FILTER (WHERE contains(t3, 'Started FahCore')) AS began,
        arg_min(struct_pack(t := utc_timestamp), place) FILTER (WHERE contains(t3, 'Final')) AS final,
        count(*) FILTER (WHERE contains(t3, 'Started FahCore')) AS n_starts,
        sum(TRY_CAST(regexp_extract(t3, '\d+') AS DOUBLE)) FILTER (WHERE contains(t3, 'Final')) AS credits,
        bool_or(starts_with(t3, '0x')) AS ran, min(place) FILTER (WHERE NOT error) AS first_line, max(place) FILTER (WHERE error) AS last_error
    FROM numbered GROUP BY ALL
),
ended AS (
    SELECT *, lead(job_number) OVER (PARTITION BY client_id, machine_id, folding_slot, work_unit ORDER BY job_number) AS next_job FROM jobs
)
SELECT client_id, machine_id, folding_slot, work_unit, job_number, named.project AS project, named.core AS core,
    fetched.t AS downloaded_at, began.t AS started_at, final.t AS credited_at, n_starts, credits,
    CASE WHEN final IS NOT NULL THEN 'credited' WHEN last_error > first_line THEN 'failed'
        WHEN next_job IS NOT NULL THEN 'dropped' ELSE 'open' END AS outcome
FROM ended WHERE job_number > 0 OR ran
"""
)

PROCESSOR_PERIODS = (
    "WITH"
    + _BY_MACHINE
    + _UTC_STEPS
    + _PROCESSORS
    + r""", starts AS (SELECT client_id, log_file_name, min(utc_timestamp) AS start FROM utc GROUP BY ALL),
sums AS (SELECT client_id, log_file_name, folding_slot, sum(credits) AS credits, sum(seconds) AS seconds FROM amounts GROUP BY ALL),
slot_files AS (
    SELECT client_id, log_file_name, substr(t2, 3) AS folding_slot, min(utc_timestamp) AS first_at, max(utc_timestamp) AS last_at
    FROM utc WHERE regexp_matches(t2, 'FS\d') GROUP BY ALL
),
equipped AS (
    SELECT f.*, s.start, a.credits, a.seconds,
        CASE WHEN p.processor_name IS NOT NULL THEN struct_pack(name := p.processor_name, kind := p.processor_type) END AS here
    FROM slot_files AS f JOIN starts AS s USING (client_id, log_file_name)
    LEFT JOIN sums AS a USING (client_id, log_file_name, folding_slot)
    LEFT JOIN processors AS p USING (client_id, log_file_name, folding_slot)
),
filled_in AS (
    SELECT *, last_value(here IGNORE NULLS) OVER (PARTITION BY client_id, folding_slot ORDER BY start NULLS LAST, log_file_name) AS processor
    FROM equipped
),
changes AS (
    SELECT *, row_number() OVER w = 1 OR lag(processor) OVER w IS DISTINCT FROM processor AS changed
    FROM filled_in WINDOW w AS (PARTITION BY client_id, folding_slot ORDER BY start NULLS LAST, log_file_name)
),
periods AS (
    SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY client_id, folding_slot ORDER BY start NULLS LAST, log_file_name) AS period_number
    FROM changes
)
SELECT split_part(client_id, chr(1), 1) AS client_id, NULLIF(split_part(client_id, chr(1), 2), '') AS machine_id, folding_slot, period_number,
    processor.name AS processor_name, processor.kind AS processor_type, min(first_at) AS valid_from, max(last_at) AS valid_to,
    COALESCE(sum(credits), 0) AS total_credits, COALESCE(sum(seconds), 0) / 3600.0 AS processing_hours,
    COALESCE(sum(credits), 0) / NULLIF(COALESCE(sum(seconds), 0) / 3600.0, 0) AS credits_per_hour
FROM periods GROUP BY ALL
"""
)

SLOT_WEEKS = (
    "WITH"
    + _UTC
    + r""", with_time AS (SELECT * FROM utc WHERE utc_timestamp IS NOT NULL),
ends AS (SELECT client_id, log_file_name, max(utc_timestamp) AS file_end FROM with_time GROUP BY ALL),
logged AS (
    SELECT client_id, log_file_name, unnest(generate_series(CAST(epoch(first) AS BIGINT), CAST(epoch(last) AS BIGINT) - 1)) AS second
    FROM (SELECT client_id, log_file_name, utc_date, min(utc_timestamp) AS first, max(utc_timestamp) AS last FROM with_time GROUP BY ALL)
),
slot_lines AS (
    SELECT client_id, log_file_name, line_no, substr(t2, 3) AS slot, t1 AS label, t3, utc_timestamp
    FROM with_time WHERE regexp_matches(t2, 'FS\d')
),
next_ends AS (
    SELECT *, first_value(CASE WHEN contains(t3, 'FahCore returned') THEN utc_timestamp END IGNORE NULLS) OVER w AS returned,
        first_value(CASE WHEN contains(t3, 'Download complete') OR contains(t3, 'Upload complete') THEN utc_timestamp END IGNORE NULLS) OVER w AS moved
    FROM slot_lines
    WINDOW w AS (PARTITION BY client_id, log_file_name, slot, label ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
spans AS (
    SELECT client_id, log_file_name, slot, TRUE AS runs, utc_timestamp AS first, COALESCE(returned, file_end) AS last
    FROM next_ends JOIN ends USING (client_id, log_file_name) WHERE contains(t3, 'Started FahCore on PID')
    UNION ALL
    SELECT client_id, log_file_name, slot, FALSE, utc_timestamp, COALESCE(moved, file_end)
    FROM next_ends JOIN ends USING (client_id, log_file_name) WHERE contains(t3, 'Downloading') OR contains(t3, 'Uploading')
),
busy AS (
    SELECT client_id, log_file_name, slot, second, bool_or(runs) AS runs
    FROM (SELECT * EXCLUDE (first, last), unnest(generate_series(CAST(epoch(first) AS BIGINT), CAST(epoch(last) AS BIGINT) - 1)) AS second
          FROM spans WHERE last > first)
    GROUP BY ALL
)
SELECT client_id, slot AS folding_slot, CAST(date_trunc('week', make_timestamp(second * 1000000)) AS DATE) AS week_start,
    count(*) / 3600.0 AS log_hours, count(*) FILTER (WHERE runs) / 3600.0 AS running_hours,
    count(*) FILTER (WHERE NOT runs) / 3600.0 AS transfer_hours, count(*) FILTER (WHERE runs IS NULL) / 3600.0 AS waiting_hours
FROM (SELECT DISTINCT client_id, log_file_name, slot FROM slot_lines) JOIN logged USING (client_id, log_file_name)
LEFT JOIN busy USING (client_id, log_file_name, slot, second)
GROUP BY ALL
"""
)
