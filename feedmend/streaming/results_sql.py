"""DuckDB queries for the expected contents of the streaming tables once all input has been processed."""

from feedmend.plans.accounts_sql import ITEMS
from feedmend.plans.archive_sql import STATEMENTS
from feedmend.plans.common_sql import (
    FEED_POLICIES,
    FEEDS,
    MAPPED_STATUS,
    is_real_number,
    with_status_mappings,
)
from feedmend.plans.files_sql import DELIVERIES
from feedmend.plans.opportunities_sql import INSERTS, removed_ids_cte

STREAM_NEW_FILES = f"""
WITH {FEEDS}, {DELIVERIES},
accepted AS (
    FROM backlog b WHERE NOT EXISTS (
        FROM deliveries d WHERE d.feed = b.feed AND d.arrived_at < b.arrived_at AND d.sort_key >= b.sort_key
    )
)
SELECT * FROM delivered SEMI JOIN accepted USING (file_path)"""

STREAM_LATEST_FEED_STATE = f"""
WITH {STATEMENTS}
SELECT feed, policy_number, raw_status, file_path, line_no, count(*) OVER on_number AS file_count
FROM statements
WINDOW on_number AS (PARTITION BY feed, policy_number)
QUALIFY sort_key = max(sort_key) OVER on_number"""

STREAM_LAPSE_ALERTS = f"""
WITH {FEEDS}, {FEED_POLICIES}
SELECT policy_id, feed, policy_number, arg_min({MAPPED_STATUS}, line_no) AS reported_status, min(line_no) AS line_no,
       count(*) AS hits
FROM ({with_status_mappings("staged_rows")}) JOIN feed_policies USING (feed, policy_number)
WHERE {is_real_number("policy_number")} AND status = 'Active'
  AND {MAPPED_STATUS} IN ('Withdrawn', 'Terminated', 'Terminated - Deceased')
GROUP BY policy_id, feed, policy_number"""

STREAM_TIMELINE_HEADS = f"""
WITH {ITEMS}
SELECT parent_id, count(*) AS item_count, count(*) FILTER (NOT complete) AS open_count,
       arg_max(task_id, item_no) AS last_task_id, max(activity_date) AS last_date,
       arg_max(item_type, item_no) AS last_type
FROM items GROUP BY ALL"""

STREAM_MAINTAIN_CHILDREN = f"""
WITH RECURSIVE {INSERTS},
added AS (
    SELECT opportunity_id, parent_id, insurance_lines FROM inserts ANTI JOIN opportunities USING (opportunity_id)
),
everything AS (
    FROM (
        FROM opportunities
        UNION ALL SELECT *, NULL FROM added
        UNION ALL SELECT NULL, opportunity_id, NULL, line FROM added JOIN lines ON contains(insurance_lines, line)
    )
),
{removed_ids_cte("everything")}
SELECT * FROM everything ANTI JOIN removed a ON a.id = opportunity_id ANTI JOIN removed b ON b.id = parent_id"""
