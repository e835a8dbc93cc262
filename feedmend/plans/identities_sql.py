"""DuckDB reference queries for the jobs in ``identities``.

There is no query for fuzzy match candidates, because DuckDB computes edit distance in bytes rather than characters.
"""

from feedmend.plans.common_sql import FEED_POLICIES, FEEDS, is_real_number, key_fields

IDENTITY_KEY_COLLISIONS = f"""
WITH {FEEDS}, {FEED_POLICIES}
SELECT r.feed, r.identity_key, count(DISTINCT policy_id) AS placeholders, count(DISTINCT r.policy_number) AS numbers,
       min(policy_id) AS first_policy_id, arg_min(r.policy_number, line_no) AS first_number
FROM staged_rows r JOIN feed_policies p ON p.feed = r.feed AND p.match_key = r.identity_key
WHERE {is_real_number("r.policy_number")} AND NOT {is_real_number("p.policy_number")} AND status IS DISTINCT FROM 'Replaced'
GROUP BY ALL HAVING placeholders > 1 OR numbers > 1"""

IDENTITY_MISMATCH_AUDIT = f"""
WITH {FEEDS}, {FEED_POLICIES},
unequal AS (
    SELECT feed, line_no, policy_id, {key_fields("match_key", "feed")} AS ours,
           {key_fields("r.identity_key", "feed")} AS theirs
    FROM staged_rows r JOIN feed_policies USING (feed, policy_number)
    WHERE {is_real_number("policy_number")} AND r.identity_key != match_key
)
SELECT feed, line_no, policy_id, if(ours IS NULL OR theirs IS NULL, 'unreadable', array_to_string(list_filter(
    ['surname', 'birth', 'place', 'carrier', 'effective', 'coverage'], lambda name, i: ours[i] != theirs[i]
), ',')) AS differing
FROM unequal"""
