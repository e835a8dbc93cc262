"""DuckDB reference queries for the jobs in ``match_audits``."""

from feedmend.plans.common_sql import FEEDS, is_real_number
from feedmend.plans.reconcile_sql import PAIRS

UNMATCHED_FEED_ROWS = f"""
WITH {PAIRS}
SELECT feed, line_no, policy_number, CASE
    WHEN policy_number IS NULL OR NOT {is_real_number("policy_number")} THEN 'no_number'
    WHEN EXISTS (FROM feed_policies p WHERE p.feed = r.feed AND p.policy_number = r.policy_number) THEN 'held_in_feed'
    WHEN EXISTS (FROM policies p WHERE p.policy_number = r.policy_number) THEN 'other_carrier'
    WHEN feed != 'Upland' AND copies > 1 THEN 'repeated'
    WHEN identity_key IS NULL THEN 'no_key'
    ELSE 'not_found'
END AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY feed, policy_number) AS copies FROM staged_rows) r
SEMI JOIN feeds USING (feed) ANTI JOIN pairs USING (feed, line_no)"""

CONFLICTING_STATUS_REPORTS = f"""
WITH {FEEDS}
SELECT feed, policy_number, count(*) AS row_count, count(DISTINCT [raw_status]) AS variants,
       first(raw_status ORDER BY line_no) AS first_status, last(raw_status ORDER BY line_no) AS last_status
FROM staged_rows SEMI JOIN feeds USING (feed)
WHERE {is_real_number("policy_number")}
GROUP BY ALL HAVING variants > 1"""

STATUS_DRIFT_MATRIX = f"""
WITH {PAIRS},
cells AS (
    SELECT feed, coalesce(crm_status, '(none)') AS crm_status, coalesce(status, '(none)') AS feed_status,
           count(DISTINCT policy_id) AS policy_count
    FROM pairs GROUP BY ALL
)
SELECT *, policy_count / sum(policy_count) OVER (PARTITION BY feed, crm_status) AS share FROM cells"""

POLICIES_MISSING_FROM_FEED = f"""
WITH {PAIRS}
SELECT policy_id, feed, policy_number, status, (
    SELECT min(r.policy_number) FROM staged_rows r
    WHERE r.feed = p.feed AND r.identity_key = p.match_key AND {is_real_number("r.policy_number")}
) AS suggested_number
FROM feed_policies p ANTI JOIN pairs USING (policy_id)
WHERE status IN ('Active', 'Pending Carrier Approval')"""

MATCH_COVERAGE_BY_CARRIER = f"""
WITH {PAIRS},
best AS (SELECT policy_id, min(list_position(['exact', 'prefix', 'identity'], tier)) AS rank FROM pairs GROUP BY 1)
SELECT carrier_id, feed, count(*) AS policy_count, count(*) FILTER (NOT {is_real_number("policy_number")}) AS placeholders,
       count(*) FILTER (rank = 1) AS by_exact, count(*) FILTER (rank = 2) AS by_prefix,
       count(*) FILTER (rank = 3) AS by_identity, count(rank) / count(*) AS match_rate
FROM feed_policies LEFT JOIN best USING (policy_id)
GROUP BY ALL"""
