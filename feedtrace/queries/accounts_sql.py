"""DuckDB reference SQL for the account feed queries."""

_LATEST_CTE = """
latest AS (
    SELECT * FROM account_records WHERE acct_no IS NOT NULL AND branch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY acct_no, branch, rec_type, if(rec_type IN (9005, 9019), code, '')
                               ORDER BY file_date DESC NULLS LAST, record_id DESC) = 1)"""

_AMOUNT_AGGREGATES = """
       max(value) FILTER (code = 'FEE') AS fee, max(value) FILTER (code = 'INTEREST') AS interest,
       max(value) FILTER (code = 'HOLD') AS hold_amount, max(value) FILTER (code = 'LIMIT') AS limit_amount"""

ACCOUNT_EXTRACT = f"""
WITH {_LATEST_CTE},
base AS (
    SELECT acct_no, branch, acct_no || '|' || branch AS acct_key, holder, product, status, opened, value AS balance
    FROM latest WHERE rec_type = 9000),
addresses AS (SELECT acct_no, branch, city, postcode FROM latest WHERE rec_type = 9004),
settings AS (
    SELECT acct_no, branch, max(setting) FILTER (code = 'TIER') AS tier, max(setting) FILTER (code = 'LANG') AS lang,
           max(setting) FILTER (code = 'STMT') AS stmt, max(setting) FILTER (code = 'SWEEP') AS sweep
    FROM latest WHERE rec_type = 9005 GROUP BY ALL),
amounts AS (SELECT acct_no, branch, {_AMOUNT_AGGREGATES} FROM latest WHERE rec_type = 9019 GROUP BY ALL)
SELECT * FROM base
LEFT JOIN addresses USING (acct_no, branch)
LEFT JOIN settings USING (acct_no, branch)
LEFT JOIN amounts USING (acct_no, branch)
"""

ROUTING_SUMMARY = """
SELECT if(rec_type IN (9000, 9004, 9005, 9019), 'Account-' || rec_type || '-Staging', 'unrouted') AS destination,
       count(DISTINCT record_id) AS record_count,
       count(DISTINCT (acct_no, branch)) FILTER (acct_no IS NOT NULL AND branch IS NOT NULL) AS account_count,
       min(file_date) AS first_date, max(file_date) AS last_date
FROM account_records GROUP BY ALL
"""

CURRENT_ACCOUNTS = """
WITH complete AS (
    SELECT file_date FROM account_records WHERE rec_type IN (9000, 9004, 9005, 9019)
    GROUP BY ALL HAVING count(DISTINCT rec_type) = 4)
SELECT acct_no, branch, holder, product, status, value AS balance, min(file_date) OVER account AS first_date,
       file_date AS last_date, count(DISTINCT file_date) OVER account AS dates_applied
FROM account_records JOIN complete USING (file_date)
WHERE rec_type = 9000 AND acct_no IS NOT NULL AND branch IS NOT NULL
WINDOW account AS (PARTITION BY acct_no, branch)
QUALIFY row_number() OVER (PARTITION BY acct_no, branch ORDER BY file_date DESC, record_id DESC) = 1
"""

TRANSPOSED_AMOUNTS = f"""
SELECT acct_no, branch, file_date, {_AMOUNT_AGGREGATES}, count(*) AS record_count,
       count(*) FILTER (code IS NULL OR code NOT IN ('FEE', 'INTEREST', 'HOLD', 'LIMIT')) AS other_records
FROM (SELECT DISTINCT * FROM account_records)
WHERE rec_type = 9019 AND acct_no IS NOT NULL AND branch IS NOT NULL AND file_date IS NOT NULL
GROUP BY ALL
"""

UNTRANSPOSED_EXTRACT = """
SELECT * FROM (
    SELECT row_id, unnest(['status', 'product', 'holder', 'value', 'segment', 'risk_grade']) AS column_name,
           acct_no, branch, unnest([status, product, holder, value::VARCHAR, segment, risk_grade]) AS cell
    FROM delivered_extract)
WHERE cell IS NOT NULL
"""

_PAIR_CTES = f"""{_LATEST_CTE},
sources AS (
    SELECT acct_no, branch, [holder, product, status, value::VARCHAR] AS source FROM latest WHERE rec_type = 9000),
targets AS (
    SELECT acct_no, branch, arg_max([holder, product, status, value::VARCHAR], row_id) AS target
    FROM delivered_extract WHERE acct_no IS NOT NULL AND branch IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT *, source IS NOT NULL AND target IS NOT NULL AS is_pair
    FROM sources FULL JOIN targets USING (acct_no, branch)),
checked(column_name, i) AS (VALUES ('holder', 1), ('product', 2), ('status', 3), ('value', 4))"""

IDENTITY_CHECK = f"""
WITH {_PAIR_CTES}
SELECT column_name, count(*) FILTER (is_pair) AS compared,
       count(*) FILTER (is_pair AND source[i] IS DISTINCT FROM target[i]) AS mismatches,
       count(*) FILTER (is_pair AND source[i] IS NOT NULL AND target[i] IS NULL) AS nulled,
       count(source) - compared AS source_only, count(target) - compared AS target_only
FROM checked LEFT JOIN pairs ON true
GROUP BY column_name
"""

EXTRACT_DIFFERENCES = f"""
WITH {_PAIR_CTES}
SELECT acct_no, branch, column_name,
       CASE WHEN is_pair THEN 'changed' WHEN target IS NULL THEN 'source_only' ELSE 'target_only' END AS difference,
       source[i] AS source_value, target[i] AS target_value
FROM checked, pairs WHERE NOT is_pair OR source[i] IS DISTINCT FROM target[i]
"""

COMMON_COLUMN_TRANSFER = """
SELECT acct_no, nullif(branch, '') AS branch, nullif(holder, '') AS holder, nullif(product, '') AS product,
       nullif(status, '') AS status, value
FROM account_records WHERE value > 10
"""

MAPPED_RECORDS = """
SELECT 'intermediate-' || rec_type || '-extract' AS dataset, record_id, file_date, acct_no, branch,
       if(rec_type = 9000, holder, NULL) AS holder, if(rec_type = 9000, status, NULL) AS status,
       if(rec_type = 9004, city, NULL) AS city, if(rec_type = 9004, postcode, NULL) AS postcode,
       if(rec_type IN (9005, 9019), code, NULL) AS code, if(rec_type = 9005, setting, NULL) AS setting,
       if(rec_type IN (9000, 9019), value, NULL) AS value,
       concat(acct_no, '|', branch, if(rec_type IN (9005, 9019), concat('|', code), ''),
              if(rec_type = 9019, concat('|', file_date), '')) AS record_key
FROM account_records WHERE rec_type IN (9000, 9004, 9005, 9019)
"""
