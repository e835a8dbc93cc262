"""DuckDB reference queries for the jobs in ``policies`` that have exact results."""

from feedmend.plans.common_sql import FEED_POLICIES, FEEDS, is_real_number

FEED_POLICY_EXTRACT = f"""
WITH {FEEDS}, {FEED_POLICIES}
SELECT policy_id, feed, number AS policy_number, feed || '_' || number AS qualified_number, match_key, days_in_force,
       compare_status
FROM (SELECT *, if(NOT {is_real_number("policy_number")}, 'Unknown', policy_number) AS number FROM feed_policies)"""

POLICY_NUMBER_MULTIPLICITY = f"""
SELECT policy_number, count(*) AS holders, count(DISTINCT carrier_id) AS carrier_count, count(*) > 1 AS ambiguous
FROM policies WHERE {is_real_number("policy_number")}
GROUP BY ALL"""

POLICY_DATE_AUDIT = """
SELECT policy_id, 'no_approval_date' AS problem, status, synced
FROM policies WHERE status = 'Active' AND approval_date IS NULL
UNION ALL
SELECT policy_id, 'no_withdrawn_date', status, synced
FROM policies WHERE status = 'Withdrawn' AND withdrawn_date IS NULL
UNION ALL
SELECT policy_id, 'no_termination_date', status, synced
FROM policies WHERE status IN ('Terminated', 'Terminated - Deceased') AND termination_date IS NULL
UNION ALL
SELECT policy_id, 'ends_before_approval', status, synced
FROM policies WHERE withdrawn_date < approval_date OR termination_date < approval_date"""
