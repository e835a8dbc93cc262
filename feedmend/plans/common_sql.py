"""Common table expressions shared by the jobs' DuckDB reference queries.

The queries favour readability over speed and share no code with the jobs. They enumerate all pairs and use windows
and recursion freely, so they verify the jobs' optimizations independently.
"""

FEEDS = "feeds(feed) AS (VALUES ('Alder'), ('Hazel'), ('Moorland'), ('Upland'))"

FEED_POLICIES = """
feed_policies AS (
    SELECT p.*, feed, if(feed = 'Moorland', identity_key_alt, identity_key) AS match_key,
           if(feed IN ('Hazel', 'Upland') AND status = 'Terminated - Deceased', 'Terminated', status) AS compare_status
    FROM policies p
    JOIN carriers issuer ON issuer.carrier_id = p.carrier_id
    JOIN carriers parent ON parent.carrier_id = issuer.parent_id
    JOIN feeds ON feed = parent.carrier_name
)"""


def is_real_number(number: str) -> str:
    return f"lower({number}) != 'unknown'"


def with_status_mappings(relation: str) -> str:
    """Return a query that adds the ``mapped`` and ``mapped_early`` values for each row's raw status."""
    return f"""
    SELECT r.*, coalesce(listed.mapped, other.mapped) AS mapped,
           if(listed.code IS NULL, other.mapped_early, listed.mapped_early) AS mapped_early
    FROM {relation} r
    LEFT JOIN code_maps listed ON listed.feed = r.feed AND listed.kind = 'status'
        AND listed.code = if(r.feed = 'Moorland', lower(r.raw_status), r.raw_status)
    LEFT JOIN code_maps other ON other.feed = r.feed AND other.kind = 'status' AND other.code = '*'"""


MAPPED_STATUS = (
    "if(mapped_early IS NOT NULL AND days_in_force < 90, mapped_early, mapped)"
)


def key_fields(key: str, feed: str) -> str:
    """Return SQL that splits an identity key into a list of six fields, or yields null if the key is malformed."""
    parts = f"string_split({key}, '_')"
    return f"""CASE
        WHEN {feed} = 'Moorland' AND len({parts}) IN (5, 6) THEN list_append({parts}[1:5], coalesce({parts}[6], ''))
        WHEN {feed} != 'Moorland' AND len({parts}) = 10
        THEN [{parts}[1], array_to_string({parts}[2:4], '_'), {parts}[5], {parts}[6], array_to_string({parts}[7:9], '_'), {parts}[10]]
    END"""


def parse_date(text: str, pattern: str, date_format: str) -> str:
    parsed = f"try_strptime({text}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def parse_iso_date(text: str) -> str:
    return parse_date(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
