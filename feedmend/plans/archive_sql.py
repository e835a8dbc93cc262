"""DuckDB reference queries for the jobs in ``archive``."""

from feedmend.plans.common_sql import FEEDS, is_real_number
from feedmend.plans.staging_sql import STAGED

STATEMENTS = f"""{FEEDS}, {STAGED},
statements AS (
    SELECT feed, policy_number, raw_status, file_path, line_no, sort_key
    FROM staged JOIN deliveries USING (feed, file_path)
    WHERE {is_real_number("policy_number")}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, policy_number)
)"""

UNMAPPED_FEED_CODES = f"""
WITH {FEEDS}, {STAGED},
codes(file_path, kind, code) AS (
    SELECT file_path, 'status', status_reason FROM alder_records
    UNION ALL SELECT file_path, 'status', term_date FROM hazel_records
    UNION ALL SELECT file_path, 'status', lower(policy_status) FROM moorland_policies
    UNION ALL SELECT file_path, 'status', status FROM upland_records
    UNION ALL SELECT file_path, 'coverage', plan_desc FROM alder_records
    UNION ALL SELECT file_path, 'coverage', plan FROM hazel_planned
    UNION ALL SELECT file_path, 'coverage', product FROM upland_records
)
SELECT feed, kind, code, count(*) AS record_count, count(DISTINCT file_path) AS file_count,
       arg_min(file_path, sort_key) AS first_file
FROM codes JOIN deliveries USING (file_path)
WHERE code IS NOT NULL AND NOT EXISTS (
    FROM code_maps m
    WHERE m.feed = deliveries.feed AND m.kind = codes.kind
      AND (m.code = codes.code OR m.kind = 'status' AND m.code = '*')
)
GROUP BY ALL"""

DELIVERY_QUALITY_PROFILE = f"""
WITH {FEEDS}, {STAGED},
counted AS (
    SELECT *, if({is_real_number("policy_number")}, policy_number, NULL) AS number,
           count(*) OVER (PARTITION BY file_path, policy_number) AS copies
    FROM staged
)
SELECT d.file_path, d.feed, (SELECT count(*) FROM feed_lines WHERE file_path = d.file_path) AS line_count,
       count(line_no) AS staged, count(line_no) - count(number) AS without_number,
       count(line_no) - count(identity_key) AS without_key, count(DISTINCT number) AS distinct_numbers,
       count(DISTINCT number) FILTER (copies > 1) AS repeated_numbers
FROM deliveries d LEFT JOIN counted USING (file_path)
GROUP BY d.file_path, d.feed"""

DELIVERY_DIFF = f"""
WITH {STATEMENTS},
steps AS (
    SELECT feed, file_path, lag(file_path) OVER (PARTITION BY feed ORDER BY sort_key) AS previous_file
    FROM deliveries SEMI JOIN statements USING (file_path)
    QUALIFY previous_file IS NOT NULL
),
earlier AS (
    SELECT steps.file_path, policy_number, raw_status, line_no
    FROM steps JOIN statements ON statements.file_path = previous_file
),
later AS (SELECT file_path, policy_number, raw_status, line_no FROM statements)
SELECT file_path, policy_number, feed, previous_file,
       CASE WHEN earlier.line_no IS NULL THEN 'added'
            WHEN later.line_no IS NULL THEN 'removed'
            WHEN earlier.raw_status IS DISTINCT FROM later.raw_status THEN 'changed' END AS change_type,
       earlier.raw_status AS old_status, later.raw_status AS new_status
FROM earlier FULL JOIN later USING (file_path, policy_number) JOIN steps USING (file_path)
WHERE change_type IS NOT NULL"""

OVERTAKEN_DELIVERIES = f"""
WITH {STATEMENTS},
last_words AS (FROM statements QUALIFY sort_key = max(sort_key) OVER (PARTITION BY feed, policy_number))
SELECT late.file_path, late.feed, arg_max(newer.file_path, newer.sort_key) AS overtaken_by,
       (SELECT count(*) FROM last_words WHERE file_path = late.file_path) AS lost_numbers
FROM deliveries late
JOIN deliveries newer
  ON newer.feed = late.feed AND newer.arrived_at < late.arrived_at AND newer.sort_key > late.sort_key
GROUP BY late.file_path, late.feed"""

POLICY_STATUS_HISTORY = f"""
WITH {STATEMENTS},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY feed, policy_number ORDER BY sort_key)
              - row_number() OVER (PARTITION BY feed, policy_number, raw_status ORDER BY sort_key) AS island
    FROM statements
),
spells AS (
    SELECT feed, policy_number, raw_status, min(sort_key) AS since, arg_min(file_path, sort_key) AS first_file,
           arg_max(file_path, sort_key) AS last_file, count(*) AS file_count
    FROM islands GROUP BY feed, policy_number, raw_status, island
)
SELECT feed, policy_number, row_number() OVER in_order AS spell_no, raw_status, first_file, last_file, file_count,
       lead(since) OVER in_order IS NULL AS is_current
FROM spells WINDOW in_order AS (PARTITION BY feed, policy_number ORDER BY since)"""

# The exact counts that ``approx_reported_policies`` estimates.
EXACT_REPORTED_POLICIES = f"""
WITH {FEEDS}, {STAGED}
SELECT feed, period, count(*) AS row_count, count(DISTINCT policy_number) AS distinct_numbers
FROM (
    SELECT feed, policy_number, unnest([strftime(arrived_at, '%Y-%m'), 'all']) AS period
    FROM staged JOIN deliveries USING (feed, file_path) WHERE {is_real_number("policy_number")}
)
GROUP BY ALL"""
