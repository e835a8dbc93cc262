"""DuckDB reference queries for the single-pass jobs in ``reconcile``."""

from feedmend.plans.common_sql import (
    FEED_POLICIES,
    FEEDS,
    MAPPED_STATUS,
    is_real_number,
    with_status_mappings,
)


def matched_pairs_cte(rows: str) -> str:
    """Build the ``pairs`` CTE of all policy matches for ``rows``, whose ``file`` column identifies the source file."""
    return f"""
numbered_rows AS (
    SELECT *, count(*) OVER (PARTITION BY file, policy_number) AS copies
    FROM ({with_status_mappings(rows)}) WHERE policy_number IS NOT NULL
),
matchable AS (FROM feed_policies WHERE feed != 'Moorland' OR status IS DISTINCT FROM 'Replaced'),
ambiguous AS (
    SELECT DISTINCT feed, policy_number
    FROM numbered_rows SEMI JOIN matchable USING (feed, policy_number)
    WHERE feed IN ('Hazel', 'Upland') AND {is_real_number("policy_number")}
      AND policy_number IN (SELECT policy_number FROM policies GROUP BY 1 HAVING count(*) > 1)
),
by_number AS (
    SELECT file, line_no, policy_id, 'exact' AS tier
    FROM numbered_rows JOIN matchable USING (feed, policy_number) ANTI JOIN ambiguous USING (feed, policy_number)
    WHERE {is_real_number("policy_number")}
),
leftovers AS (
    FROM numbered_rows r ANTI JOIN by_number USING (file, line_no)
    WHERE copies = 1 OR feed = 'Upland'
       OR EXISTS (FROM ambiguous a WHERE a.feed = r.feed AND a.policy_number = r.policy_number)
),
by_prefix AS (
    SELECT file, line_no, policy_id, 'prefix' AS tier
    FROM leftovers r JOIN matchable p ON p.feed = r.feed AND r.policy_number = 'MOO' || p.policy_number
    WHERE r.feed = 'Moorland' AND {is_real_number("p.policy_number")}
),
by_identity AS (
    SELECT file, line_no, policy_id, 'identity' AS tier
    FROM (FROM leftovers ANTI JOIN by_prefix USING (file, line_no)) r
    JOIN matchable p ON p.feed = r.feed AND p.match_key = r.identity_key
    WHERE NOT {is_real_number("p.policy_number")}
       OR EXISTS (FROM ambiguous a WHERE a.feed = p.feed AND a.policy_number = p.policy_number)
),
pairs AS (
    SELECT r.feed, file, line_no, policy_id, tier, {MAPPED_STATUS} AS status, raw_status, r.policy_number AS feed_number,
           p.policy_number AS crm_number, p.status AS crm_status, compare_status
    FROM (FROM by_number UNION ALL FROM by_prefix UNION ALL FROM by_identity)
    JOIN numbered_rows r USING (file, line_no)
    JOIN matchable p USING (policy_id)
)"""


PAIRS = f"{FEEDS}, {FEED_POLICIES}, {matched_pairs_cte('(SELECT *, feed AS file FROM staged_rows)')}"

_CHANGES = f"""{PAIRS},
changes AS (
    SELECT policy_id, if(tier = 'prefix', feed_number[4:], feed_number) AS policy_number, feed_number, status, tier,
           feed, crm_status
    FROM pairs
    WHERE status IS NOT NULL AND crm_status IS DISTINCT FROM 'Replaced'
    WINDOW policy AS (PARTITION BY policy_id)
    QUALIFY line_no = min(line_no) OVER policy AND CASE
        WHEN tier != 'identity'
        THEN count(DISTINCT [raw_status]) OVER policy = 1 AND status IS DISTINCT FROM compare_status
        WHEN feed = 'Upland' AND {is_real_number("crm_number")}
        THEN bool_and(status IS DISTINCT FROM compare_status) OVER policy
        ELSE true
    END
)"""

_PATCHES = f"""{_CHANGES},
sources AS (
    SELECT feed, policy_number AS feed_number, issued_date, term_date
    FROM staged_rows WHERE feed != 'Moorland' OR issued_date IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY feed, policy_number)
),
patches AS (
    SELECT policy_id, feed, policy_number, nullif(status, 'Pending Carrier Approval') AS status,
           CASE WHEN status = 'Active'
                THEN coalesce(if(feed IN ('Alder', 'Moorland'), issued_date, NULL), today) END AS approval_date,
           CASE WHEN status = 'Withdrawn'
                THEN coalesce(if(feed = 'Hazel', term_date, NULL), today) END AS withdrawn_date,
           CASE WHEN status IN ('Terminated', 'Terminated - Deceased')
                THEN coalesce(if(feed IN ('Alder', 'Hazel'), term_date, NULL), today) END AS termination_date,
           true AS synced
    FROM (SELECT *, DATE '2024-02-01' AS today FROM changes) LEFT JOIN sources USING (feed, feed_number)
    WHERE status != 'Pending Carrier Approval' OR crm_status = status
),
patched AS (
    SELECT policy_id, coalesce(n.policy_number, o.policy_number) AS policy_number,
           coalesce(n.status, o.status) AS status, coalesce(n.approval_date, o.approval_date) AS approval_date,
           coalesce(n.withdrawn_date, o.withdrawn_date) AS withdrawn_date,
           coalesce(n.termination_date, o.termination_date) AS termination_date, coalesce(n.synced, o.synced) AS synced
    FROM policies o LEFT JOIN patches n USING (policy_id)
)"""

_CHANGES_OF = f"WITH {_CHANGES} SELECT policy_id, policy_number, feed_number, status, tier FROM changes WHERE feed ="

MATCH_CANDIDATES = (
    f"WITH {PAIRS} SELECT feed, line_no, policy_id, tier, status FROM pairs"
)
RECONCILE_TWO_TIER = f"{_CHANGES_OF} 'Alder'"
RECONCILE_AMBIGUOUS = f"{_CHANGES_OF} 'Hazel'"
RECONCILE_PREFIXED = f"{_CHANGES_OF} 'Moorland'"
RECONCILE_SETTLED = f"{_CHANGES_OF} 'Upland'"
STATUS_PATCHES = f"WITH {_PATCHES} SELECT * FROM patches"
APPLY_STATUS_PATCHES = f"WITH {_PATCHES} SELECT * FROM patched"

RECONCILE_RUN_COUNTS = f"""
WITH {_CHANGES}
SELECT feeds.feed, (SELECT count(*) FROM staged_rows WHERE feed = feeds.feed) AS staged, count(policy_id) AS changes,
       count(*) FILTER (tier = 'identity') AS by_identity,
       count(*) FILTER (status != 'Pending Carrier Approval') AS reportable,
       count(*) FILTER (status = 'Pending Carrier Approval' AND crm_status IS DISTINCT FROM status) AS blocked
FROM feeds LEFT JOIN changes USING (feed)
GROUP BY feeds.feed"""

POLICY_CHANGE_LOG = f"""
WITH {_PATCHES},
fields AS (
    FROM (
        SELECT side, policy_id, policy_number, status, COLUMNS('_date$|synced')::VARCHAR
        FROM (SELECT 'old' AS side, * FROM policies UNION ALL BY NAME SELECT 'new' AS side, * FROM patched)
    ) UNPIVOT INCLUDE NULLS (
        value FOR field IN (policy_number, status, approval_date, withdrawn_date, termination_date, synced)
    )
)
SELECT policy_id, field, feed, o.value AS old_value, n.value AS new_value
FROM fields o JOIN fields n USING (policy_id, field) JOIN feed_policies USING (policy_id)
WHERE o.side = 'old' AND n.side = 'new' AND o.value IS DISTINCT FROM n.value"""
