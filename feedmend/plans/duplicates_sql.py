"""DuckDB reference query for ``duplicate_policy_clusters``."""

from feedmend.plans.common_sql import is_real_number

DUPLICATE_POLICY_CLUSTERS = f"""
WITH RECURSIVE handles AS (
    SELECT policy_id, 'key ' || identity_key AS handle FROM policies
    UNION ALL
    SELECT policy_id, 'number ' || policy_number FROM policies WHERE {is_real_number("policy_number")}
    QUALIFY count(*) OVER (PARTITION BY policy_number) <= 10
),
links AS (
    SELECT a.policy_id, b.policy_id AS other FROM handles a JOIN handles b USING (handle)
    WHERE a.policy_id != b.policy_id
),
reach AS (
    SELECT policy_id, other FROM links
    UNION SELECT reach.policy_id, links.other FROM reach JOIN links ON links.policy_id = reach.other
)
SELECT policy_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""
