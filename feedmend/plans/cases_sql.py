"""DuckDB reference queries for the jobs in ``cases``."""

from feedmend.feeds.alder import FIELDS as ALDER_FIELDS
from feedmend.plans.common_sql import (
    FEED_POLICIES,
    FEEDS,
    MAPPED_STATUS,
    is_real_number,
    with_status_mappings,
)
from feedmend.plans.reconcile_sql import matched_pairs_cte
from feedmend.plans.staging_sql import STAGED

_HEADING = """
    (SELECT min(record_id) FROM crm_records WHERE kind = 'Group' AND record_name = 'Carrier Case Review') AS owner_id,
    (SELECT min(record_id) FROM crm_records WHERE kind = 'RecordType' AND record_name = 'Policy Case')
        AS record_type_id,
    'New' AS status, 'Carrier Policy Integration' AS origin, 'Policy not found' AS reason,
    'Policy Found w/ Carrier – Not in CRM' AS subject"""

_DETAILS = """array_to_string([line[1] || ': ' || coalesce(line[2], 'Not specified') FOR line IN [
    ['Policy Number', policy_number], ['Policy Status', policy_status], ['Effective Date', eff_date],
    ['State', jurisdiction], ['Last Name', last_name], ['First Name', first_name], ['Birth Date', birth_date],
    ['Product Type', product_type]
]], chr(10)) AS details"""


def _mentions_cte(text_columns: str) -> str:
    return f"""mentions AS (
    SELECT DISTINCT case_id, lower(unnest(regexp_extract_all(concat_ws(' ', {text_columns}), '[A-Za-z0-9-]+'))) AS token
    FROM review_cases
)"""


def _backlog_matches_cte(feed: str) -> str:
    subquery = f"(SELECT *, '{feed}' AS feed, file_path AS file FROM {feed}_staged SEMI JOIN backlog USING (file_path))"
    return f"{matched_pairs_cte(subquery)}, matched AS (SELECT file AS file_path, feed_number AS policy_number FROM pairs)"


_ALL_MENTIONS = _mentions_cte("status, origin, reason, subject, description")

_INCOMPLETE = f"""{FEEDS}, {FEED_POLICIES}, {STAGED},
incomplete AS (
    SELECT *, 'Moorland' AS feed, policy_status AS raw_status
    FROM moorland_records SEMI JOIN backlog USING (file_path) WHERE NOT complete
),
eligible AS (
    SELECT policy_id, lower(policy_number) AS number FROM feed_policies
    WHERE feed = 'Moorland' AND {is_real_number("policy_number")} AND status IS DISTINCT FROM 'Replaced'
),
found AS (
    SELECT *, coalesce(
        (SELECT min(policy_id) FROM eligible WHERE number = lower(policy_number)),
        (SELECT min(policy_id) FROM eligible WHERE policy_number[:3] = 'MOO' AND number = lower(policy_number[4:]))
    ) AS policy_id
    FROM ({with_status_mappings("incomplete")})
)"""

MATCH_INCOMPLETE_POLICIES = f"""
WITH {_INCOMPLETE}
SELECT file_path, line_no, feed_number, policy_id, reported AS status,
       CASE WHEN policy_id IS NULL THEN 'unmatched'
            WHEN reported IS NULL THEN 'unmapped'
            WHEN reported = stored THEN 'unchanged'
            WHEN reported = 'Pending Carrier Approval' THEN 'pending'
            ELSE 'proposed' END AS outcome
FROM (
    SELECT file_path, line_no, found.policy_number AS feed_number, policy_id, status AS stored,
           if(policy_id IS NULL, NULL, {MAPPED_STATUS}) AS reported
    FROM found LEFT JOIN policies USING (policy_id)
)"""

OPEN_INCOMPLETE_REVIEW_CASES = f"""
WITH {_INCOMPLETE}
SELECT file_path, line_no, policy_number, {_HEADING}, {_DETAILS} FROM found WHERE policy_id IS NULL"""

# Expected output of ``open_alder_review_cases``, excluding the description, whose exact wording is unspecified.
ALDER_REVIEW_CASE_HEADINGS = f"""
WITH {FEEDS}, {FEED_POLICIES}, {STAGED}, {_backlog_matches_cte("Alder")}
SELECT file_path, line_no, policy_number, {_HEADING}
FROM (
    SELECT file_path, line_no, policy AS policy_number FROM alder_records
    QUALIFY count(*) OVER (PARTITION BY file_path, {", ".join(ALDER_FIELDS)}) = 1
) SEMI JOIN backlog USING (file_path) ANTI JOIN matched USING (file_path, policy_number)"""

OPEN_MOORLAND_REVIEW_CASES = f"""
WITH {FEEDS}, {FEED_POLICIES}, {STAGED}, {_backlog_matches_cte("Moorland")}, {_ALL_MENTIONS}
SELECT file_path, line_no, policy_number, {_HEADING}, {_DETAILS}
FROM moorland_records r SEMI JOIN backlog USING (file_path) ANTI JOIN matched USING (file_path, policy_number)
WHERE {is_real_number("policy_number")}
  AND NOT EXISTS (FROM policies p WHERE lower(p.policy_number) = lower(r.policy_number))
  AND NOT EXISTS (
      FROM policies p WHERE r.policy_number[:3] = 'MOO' AND lower(p.policy_number) = lower(r.policy_number[4:])
  )
  AND NOT EXISTS (FROM mentions WHERE token = lower(policy_number))
QUALIFY file_path = min(file_path) OVER (PARTITION BY policy_number)"""

ORPHAN_CASE_COVERAGE = f"""
WITH {FEEDS}, {_ALL_MENTIONS}
SELECT feed, policy_number, count(DISTINCT case_id) AS case_count, min(case_id) AS first_case_id
FROM staged_rows r SEMI JOIN feeds USING (feed) LEFT JOIN mentions ON token = lower(policy_number)
WHERE {is_real_number("policy_number")}
  AND NOT EXISTS (FROM policies p WHERE lower(p.policy_number) = lower(r.policy_number))
  AND NOT EXISTS (
      FROM policies p
      WHERE r.feed = 'Moorland' AND r.policy_number[:3] = 'MOO' AND lower(p.policy_number) = lower(r.policy_number[4:])
  )
GROUP BY ALL"""

CLOSABLE_REVIEW_CASES = f"""
WITH {_mentions_cte("subject, description")}
SELECT case_id, min(policy_id) AS policy_id, count(DISTINCT policy_id) AS policy_count
FROM review_cases c JOIN mentions USING (case_id) JOIN policies ON lower(policy_number) = token
WHERE reason = 'Policy not found' AND c.status IS DISTINCT FROM 'Closed' AND {is_real_number("policy_number")}
GROUP BY ALL"""
