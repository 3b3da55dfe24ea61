"""DuckDB reference SQL for the arrival checks as of 2025-03-31."""

_FILE_CTES = """
objects AS (
    SELECT bucket, file_key, first(size_bytes ORDER BY landed_at DESC, notice_id DESC) AS size_bytes,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
           count(DISTINCT notice_id) AS upload_count
    FROM landed_files WHERE NOT ends_with(file_key, '/') GROUP BY ALL),
files AS (
    SELECT *, replace(file_key, prefix, '') AS file_name,
           'File ''' || file_name || ''' does not match any naming convention.' AS complaint
    FROM landing_configs JOIN objects USING (bucket) WHERE starts_with(file_key, prefix)),
matches AS (
    SELECT feed_id, file_key, place, name AS convention,
           regexp_extract(file_name, '^(?:' || pattern || ')$', 1) AS rec_type,
           regexp_extract(file_name, '^(?:' || pattern || ')$', 2) AS file_date,
           file_date >= '0001' AND try_strptime(file_date, '%Y%m%d') IS NOT NULL AS is_calendar_date
    FROM (SELECT feed_id, file_key, file_name, generate_subscripts(naming_conventions, 1) AS place,
                 unnest(naming_conventions, recursive := true)
          FROM files)
    WHERE regexp_full_match(file_name, pattern)),
classified AS (
    SELECT *, CASE WHEN file_date IS NULL THEN 'bad_name' WHEN file_date <= '20250331' THEN 'dated' ELSE 'future' END
                  AS status
    FROM files LEFT JOIN matches USING (feed_id, file_key)
    QUALIFY row_number() OVER (PARTITION BY feed_id, file_key ORDER BY file_date > '20250331', place) = 1),
first_matches AS (
    SELECT * FROM files LEFT JOIN matches USING (feed_id, file_key)
    QUALIFY row_number() OVER (PARTITION BY feed_id, file_key ORDER BY place) = 1),
dates AS (
    SELECT feed_id, file_date, count(*) AS found, list(file_name ORDER BY file_name) AS file_names,
           CASE WHEN found = file_count THEN 'complete' WHEN found < file_count THEN 'too_few' ELSE 'too_many' END
               AS status,
           max(last_landed_at) AS last_landed_at, list(place) AS places
    FROM classified WHERE classified.status = 'dated' GROUP BY feed_id, file_date, file_count)"""

FEED_FILES = f"""
WITH {_FILE_CTES}
SELECT feed_id, file_key, file_name, size_bytes, first_landed_at, last_landed_at, upload_count FROM files
"""

CLASSIFIED_FILES = f"""
WITH {_FILE_CTES}
SELECT feed_id, file_key, file_name, status, convention, rec_type, file_date, is_calendar_date FROM classified
"""

DELIVERIES = f"""
WITH {_FILE_CTES}
SELECT feed_id, file_date, found, file_names, status,
       if(status = 'complete', row_number() OVER (PARTITION BY feed_id, status ORDER BY file_date), NULL)::INT
           AS process_order
FROM dates
"""

DELIVERY_COUNTS = f"WITH {_FILE_CTES} SELECT feed_id, file_date, found, status, last_landed_at FROM dates"

DATED_OUTCOME = f"""
WITH {_FILE_CTES}
SELECT feed_id, if(count(*) FILTER (status = 'bad_name') > 0, 206, 200) AS status_code,
       coalesce(list(complaint ORDER BY file_key) FILTER (status = 'bad_name'), []) AS errors,
       count(*) FILTER (status = 'future') AS future_files,
       (SELECT count(*) FROM dates d WHERE d.feed_id = c.feed_id AND d.status = 'complete') AS complete_dates,
       (SELECT count(*) FROM dates d WHERE d.feed_id = c.feed_id AND d.status <> 'complete') AS skipped_dates
FROM landing_configs c LEFT JOIN classified USING (feed_id) GROUP BY c.feed_id
"""

STRICT_CHECK = f"""
WITH {_FILE_CTES},
feeds AS (
    SELECT feed_id, c.file_count, count(file_key) AS found,
           arg_min(complaint, file_key) FILTER (status = 'bad_name') AS complaint
    FROM landing_configs c LEFT JOIN classified USING (feed_id) GROUP BY ALL)
SELECT feed_id, found,
       CASE WHEN found <> file_count THEN 'count_mismatch' WHEN complaint IS NULL THEN 'ok' ELSE 'bad_name' END
           AS status,
       if(found <> file_count, 'File count mismatch: Expected ' || file_count || ', Found ' || found,
          coalesce(complaint, 'Success: File count and naming conventions match!')) AS message
FROM feeds
"""

YESTERDAY_CHECK = f"""
WITH {_FILE_CTES}
SELECT feed_id, count(*) FILTER (file_date = '20250330') AS yesterday_files,
       count(*) FILTER (is_calendar_date AND file_date <> '20250330') AS other_dates,
       count(*) FILTER (NOT is_calendar_date) AS invalid_dates,
       count(file_key) FILTER (file_date IS NULL) AS bad_names,
       yesterday_files = c.file_count AND count(file_key) = c.file_count AS passed
FROM landing_configs c LEFT JOIN first_matches USING (feed_id) GROUP BY feed_id, c.file_count
"""

MISSING_DELIVERIES = f"""
WITH {_FILE_CTES},
days AS (
    SELECT *, unnest(generate_series(DATE '2025-03-01', DATE '2025-03-30', INTERVAL 1 DAY))::DATE AS due_date
    FROM landing_configs),
due AS (
    SELECT days.*, coalesce(found, 0) AS found, coalesce(places, []) AS places
    FROM days LEFT JOIN dates ON dates.feed_id = days.feed_id AND file_date = strftime(due_date, '%Y%m%d')
    QUALIFY coalesce(strftime(due_date, '%Y%m%d') >= min(file_date) OVER (PARTITION BY days.feed_id), true))
SELECT feed_id, due_date, found,
       [convention.name FOR convention, place IN naming_conventions IF NOT list_contains(places, place)]
           AS absent_conventions
FROM due WHERE found < file_count
"""

# The exact delays underlying the approximate quantiles.
EXACT_ARRIVAL_DELAYS = f"""
WITH {_FILE_CTES}
SELECT convention, list(floor(epoch(first_landed_at - try_strptime(file_date, '%Y%m%d')))::BIGINT) AS delays
FROM first_matches WHERE is_calendar_date AND file_date <= '20250331' GROUP BY ALL
"""

# Each file's date is evaluated on arrival and re-evaluated at every subsequent midnight.
DELIVERY_REPORTS = f"""
WITH {_FILE_CTES},
moments AS (
    SELECT feed_id, file_key, greatest(first_landed_at, midnight) AS moment
    FROM (SELECT *, unnest(generate_series(first_landed_at::DATE, DATE '2025-04-03', INTERVAL 1 DAY)) AS midnight
          FROM files)
    WHERE moment <= TIMESTAMP '2025-04-03 12:00'),
dated AS (
    SELECT feed_id, moment, arg_min(file_date, place) AS current,
           lag(current) OVER (PARTITION BY feed_id, file_key ORDER BY moment) AS previous
    FROM moments JOIN matches USING (feed_id, file_key) WHERE file_date <= strftime(moment, '%Y%m%d')
    GROUP BY feed_id, file_key, moment),
changes AS (
    SELECT feed_id, file_date, moment, sum(step) AS change
    FROM (SELECT feed_id, moment, unnest([current, previous]) AS file_date, unnest([1, -1]) AS step FROM dated)
    WHERE file_date IS NOT NULL GROUP BY ALL HAVING change <> 0),
counts AS (SELECT *, (sum(change) OVER (PARTITION BY feed_id, file_date ORDER BY moment))::BIGINT AS n FROM changes),
deadlines AS (
    SELECT feed_id, file_count, strftime(due, '%Y%m%d') AS file_date, due + INTERVAL 48 HOUR AS moment
    FROM landing_configs, generate_series(DATE '2025-03-01', DATE '2025-04-01', INTERVAL 1 DAY) AS days(due))
SELECT feed_id, file_date, moment AS reported_at,
       CASE WHEN n = file_count THEN 'complete' WHEN n < file_count THEN 'too_few' ELSE 'too_many' END AS status,
       n AS found
FROM counts JOIN landing_configs USING (feed_id)
UNION ALL
SELECT feed_id, file_date, moment, 'overdue', coalesce(n, 0)
FROM deadlines ASOF LEFT JOIN counts USING (feed_id, file_date, moment) WHERE coalesce(n, 0) < file_count
"""
