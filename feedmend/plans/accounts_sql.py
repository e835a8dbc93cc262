"""DuckDB reference queries for the jobs in ``accounts``."""

ITEMS = """
items AS (
    SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY activity_date, task_id) AS item_no,
           CASE lower(task_type) WHEN 'call' THEN 'Call' WHEN 'meeting' THEN 'Meeting' WHEN 'email' THEN 'Email'
                ELSE 'Task' END AS item_type,
           coalesce(lower(status) = 'complete', false) AS complete
    FROM tasks
    WHERE parent_id IS NOT NULL AND activity_date IS NOT NULL
      AND (task_type IS NULL OR lower(task_type) IN ('other', 'call', 'meeting', 'email'))
)"""

ACTIVE_ACCOUNTS = """
SELECT record_id AS account_id, record_name AS account_name, active
FROM crm_records WHERE kind = 'Account' AND lower(active) = 'yes'"""

ACTIVITY_TIMELINE = f"""
WITH {ITEMS}
SELECT task_id, parent_id, item_no, item_type, subject, description AS detail, activity_date,
       concat_ws('/', month(activity_date), day(activity_date), year(activity_date)) AS short_date,
       contact.record_name AS recipient, owner.record_name AS assignee, complete
FROM items
LEFT JOIN crm_records contact ON contact.record_id = contact_id
LEFT JOIN crm_records owner ON owner.record_id = owner_id"""

TIMELINE_PAGES = f"""
WITH {ITEMS}
SELECT parent_id, (item_no - 1) // 50 + 1 AS page_no,
       list(struct_pack(task_id, item_type, activity_date, subject, complete) ORDER BY item_no) AS entries
FROM items GROUP BY ALL"""

ACCOUNT_ACTIVITY_SUMMARY = f"""
WITH {ITEMS}
SELECT account_id, count(*) FILTER (item_type = 'Call') AS calls, count(*) FILTER (item_type = 'Email') AS emails,
       count(*) FILTER (item_type = 'Meeting') AS meetings, count(*) FILTER (item_type = 'Task') AS other_tasks,
       count(*) FILTER (activity_date < '2024-02-01' AND NOT complete) AS overdue,
       max(activity_date) FILTER (activity_date <= '2024-02-01') AS last_date,
       min(activity_date) FILTER (activity_date > '2024-02-01') AS next_date
FROM ({ACTIVE_ACCOUNTS}) LEFT JOIN items ON parent_id = account_id
GROUP BY ALL"""
