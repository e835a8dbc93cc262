"""DuckDB reference queries for the jobs in ``opportunities``."""

_LINES = "lines(line) AS (VALUES ('Life'), ('Health'), ('Dental'), ('Vision'))"

INSERTS = f"""{_LINES},
inserts AS (
    FROM opportunity_events WHERE event_type = 'insert'
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY event_id) = 1
)"""


def removed_ids_cte(rows: str) -> str:
    """Build the recursive CTE ``removed``: the deleted ids and all their descendants in ``rows``."""
    return f"""removed(id) AS (
    SELECT opportunity_id FROM opportunity_events WHERE event_type = 'delete'
    UNION SELECT opportunity_id FROM {rows} JOIN removed ON parent_id = id
)"""


CREATE_OPPORTUNITY_CHILDREN = f"""
WITH {INSERTS}
SELECT opportunity_id AS parent_id, line AS insurance_line FROM inserts JOIN lines ON contains(insurance_lines, line)"""

CASCADE_DELETE_OPPORTUNITIES = f"""
WITH RECURSIVE {removed_ids_cte("opportunities")}
SELECT * FROM opportunities ANTI JOIN removed ON id = opportunity_id"""

OPPORTUNITY_CHILD_AUDIT = """
FROM (
    SELECT opportunity_id, line AS insurance_line, coalesce(contains(insurance_lines, line), false)::INT AS wanted,
           (SELECT count(*) FROM opportunities c WHERE c.parent_id = o.opportunity_id AND c.insurance_line = line)
               AS present
    FROM (SELECT *, unnest(['Life', 'Health', 'Dental', 'Vision']) AS line FROM opportunities) o
)
WHERE wanted != present"""

OPPORTUNITY_ROOTS = """
WITH RECURSIVE tree AS (
    SELECT opportunity_id, opportunity_id AS root_id, 0::BIGINT AS steps_up,
           if(parent_id IS NULL, 'rooted', 'dangling') AS link_state
    FROM opportunities o WHERE NOT EXISTS (FROM opportunities WHERE opportunity_id = o.parent_id)
    UNION ALL
    SELECT child.opportunity_id, root_id, steps_up + 1, link_state
    FROM tree JOIN opportunities child ON child.parent_id = tree.opportunity_id
)
SELECT opportunity_id, root_id, steps_up, family_size, coalesce(link_state, 'cyclic') AS link_state
FROM opportunities
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM tree) USING (opportunity_id)"""
