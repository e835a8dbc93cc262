"""DuckDB queries that reproduce the results of the jobs in ``staging``."""

from feedmend.plans.common_sql import FEEDS, parse_iso_date, parse_date
from feedmend.plans.files_sql import RECORDS

_ZIP = r"ltrim(regexp_replace(zip, '\.0$', ''), '0')"


def _capitalize(text: str) -> str:
    return f"upper(({text})[1:1]) || lower(({text})[2:])"


def _parse_yyyymmdd(text: str) -> str:
    return parse_date(text, r"\d{8}", "%Y%m%d")


def _parse_mmddyyyy(text: str) -> str:
    return parse_date(
        f"if(length({text}) = 7, '0' || {text}, {text})", r"\d{8}", "%m%d%Y"
    )


def _parse_slash_date(text: str) -> str:
    return parse_date(text, r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")


def _format_date(date_expr: str, separator: str) -> str:
    return f"year({date_expr}) || '{separator}' || month({date_expr}) || '{separator}' || day({date_expr})"


def _reorder_date_parts(text: str) -> str:
    parts = f"string_split({text}, '/')"
    return f"if(len({parts}) = 3, {parts}[3] || '_' || {parts}[1] || '_' || {parts}[2], NULL)"


STAGED = rf"""{RECORDS},
hazel_planned AS (
    SELECT *, if(contains(product, 'HMO'), replace(product, ' ', ''), product) AS plan FROM hazel_records
),
alder_staged AS (
    SELECT file_path, line_no, policy AS policy_number, status_reason AS raw_status,
           insured_last || '_' || {_format_date(_parse_mmddyyyy("insured_birth_date"), "_")} || '_' || {_ZIP} || '_Alder_'
               || {_format_date(_parse_yyyymmdd("eff_date"), "_")} || '_' || mapped AS identity_key,
           {_parse_yyyymmdd("issued_date")} AS issued_date, {_parse_yyyymmdd("term_date")} AS term_date
    FROM alder_records LEFT JOIN code_maps ON feed = 'Alder' AND kind = 'coverage' AND code = plan_desc
),
hazel_staged AS (
    SELECT file_path, line_no, umid AS policy_number, term_date AS raw_status,
           {_capitalize("string_split(replace(member, ' ', ''), ',')[1]")} || '_' || {_reorder_date_parts("dob")} || '_'
               || {_ZIP} || '_Hazel_' || {_reorder_date_parts("eff_date")} || '_' || mapped AS identity_key,
           NULL::DATE AS issued_date, {_parse_slash_date("term_date")} AS term_date
    FROM hazel_planned LEFT JOIN code_maps ON feed = 'Hazel' AND kind = 'coverage' AND code = plan
    WHERE dob IS NOT NULL AND product IS DISTINCT FROM 'Current MES'
),
moorland_staged AS (
    SELECT file_path, line_no, policy_number, policy_status AS raw_status,
           {_capitalize("last_name")} || '_' || {_format_date(parse_iso_date("birth_date"), "-")} || '_' || jurisdiction
               || '_Moorland_' || {_format_date(parse_iso_date("eff_date"), "-")} || coalesce('_' || coverage, '')
               AS identity_key,
           {parse_iso_date("issue_date")} AS issued_date, NULL::DATE AS term_date
    FROM moorland_records WHERE complete
),
upland_staged AS (
    SELECT file_path, line_no, digits[:-2] || '-' || digits[-1] AS policy_number, status AS raw_status,
           {_capitalize("member")} || '_' || {_format_date(_parse_mmddyyyy("dob"), "_")} || '_' || {_ZIP} || '_Upland_'
               || {_format_date(_parse_mmddyyyy("eff_date"), "_")} || '_' || mapped AS identity_key,
           NULL::DATE AS issued_date, NULL::DATE AS term_date
    FROM (SELECT *, if(length(umid) < 10, lpad(umid, 10, '0'), umid) AS digits FROM upland_records)
    LEFT JOIN code_maps ON feed = 'Upland' AND kind = 'coverage' AND code = product
    WHERE eff_date IS NOT NULL
),
staged AS (
    SELECT 'Alder' AS feed, * FROM alder_staged
    UNION ALL SELECT 'Hazel', * FROM hazel_staged
    UNION ALL SELECT 'Moorland', * FROM moorland_staged
    UNION ALL SELECT 'Upland', * FROM upland_staged
)"""

STAGE_ALDER_FEED = f"WITH {FEEDS}, {STAGED} SELECT * FROM alder_staged"
STAGE_HAZEL_FEED = f"WITH {FEEDS}, {STAGED} SELECT * FROM hazel_staged"
STAGE_MOORLAND_FEED = f"WITH {FEEDS}, {STAGED} SELECT * FROM moorland_staged"
STAGE_UPLAND_FEED = f"WITH {FEEDS}, {STAGED} SELECT * FROM upland_staged"

REPLACE_STAGED_ROWS = f"""
WITH {FEEDS}, {STAGED},
newest AS (
    SELECT feed, arg_max(file_path, sort_key) AS file_path FROM deliveries WHERE feed IN ('Alder', 'Upland') GROUP BY 1
)
SELECT * EXCLUDE (file_path) FROM staged SEMI JOIN newest USING (file_path)
UNION ALL
SELECT * FROM staged_rows SEMI JOIN feeds USING (feed) ANTI JOIN newest USING (feed)"""
