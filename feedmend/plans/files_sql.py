"""DuckDB reference queries for the jobs in ``files``.

XML is parsed with regular expressions, which is sufficient for the simple elements the carrier sends: no comments,
CDATA sections or numeric character references.
"""

from feedmend.feeds.alder import FIELDS as ALDER_FIELDS
from feedmend.plans.common_sql import FEEDS

_CELL = '("([^"]|"")*"|[^",]*)'


def _sort_key(path: str) -> str:
    tokens = f"string_split({path}, '_')"
    year_first_path = f"array_to_string({tokens}[1:2] || [{tokens}[3][5:8] || {tokens}[3][1:4]] || {tokens}[4:], '_')"
    return f"if(feed = 'Hazel' AND regexp_full_match({tokens}[3], '[0-9]{{8}}'), {year_first_path}, {path})"


def _fixed_width_field(first: int, last: int) -> str:
    return rf"nullif(regexp_replace(line[{first + 1}:{last + 1}], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')"


def _inner_xml(xml: str, tag: str) -> str:
    return f"regexp_extract({xml}, '<{tag}(?: [^>]*)?/>|<{tag}(?: [^>]*)?>(.*?)</{tag}>', 1)"


def _decode_xml_text(text: str) -> str:
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("apos", "''"),
        ("quot", '"'),
        ("amp", "&"),
    ):
        text = f"replace({text}, '&{entity};', '{character}')"
    return f"nullif({text}, '')"


def _child(xml: str, tag: str) -> str:
    return _decode_xml_text(_inner_xml(xml, tag))


DELIVERIES = f"""
deliveries AS (
    SELECT *, {_sort_key("file_path")} AS sort_key
    FROM feed_files
    WHERE CASE feed
        WHEN 'Alder' THEN ends_with(file_path, '.txt') AND contains(file_path, 'Larkfen')
            AND contains(file_path, 'Enrollment_Status')
        WHEN 'Hazel' THEN contains(file_path, 'EP10')
        WHEN 'Moorland' THEN true
        WHEN 'Upland' THEN starts_with(file_path, 'Upland/Status_larkfen_')
    END
),
cursors AS (
    SELECT feed, arg_max(last_file, {_sort_key("last_file")}) AS cursor_file,
           max({_sort_key("last_file")}) AS cursor_key
    FROM feeds LEFT JOIN carriers ON carrier_name = feed
    GROUP BY feed
),
backlog AS (
    SELECT deliveries.* FROM deliveries JOIN cursors USING (feed) WHERE cursor_key IS NULL OR sort_key > cursor_key
),
delivered AS (SELECT file_path, line_no, feed, line FROM feed_lines JOIN deliveries USING (file_path))"""

RECORDS = rf"""{DELIVERIES},
csv_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CELL}(,{_CELL})*') THEN [
        nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '{_CELL},', 1)
    ] END AS cells
    FROM delivered WHERE feed IN ('Alder', 'Hazel')
),
alder_records AS (
    SELECT file_path, line_no, {", ".join(f"cells[{i}] AS {name}" for i, name in enumerate(ALDER_FIELDS, start=1))}
    FROM csv_lines WHERE feed = 'Alder' AND len(cells) = 39
),
hazel_lines AS (
    SELECT *, first_value(line) OVER in_file AS header, first_value(cells) OVER in_file AS headings
    FROM csv_lines WHERE feed = 'Hazel'
    WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
),
hazel_records AS (
    SELECT file_path, line_no,
           cells[list_position(headings, 'UMID')] AS umid,
           cells[list_position(headings, 'Member')] AS member,
           cells[list_position(headings, 'DOB')] AS dob,
           cells[list_position(headings, 'Zip')] AS zip,
           cells[list_position(headings, 'Product')] AS product,
           cells[list_position(headings, 'Eff_Date')] AS eff_date,
           cells[list_position(headings, 'Term_Date')] AS term_date
    FROM hazel_lines WHERE line != header AND len(cells) = len(headings)
),
upland_records AS (
    SELECT file_path, line_no, {_fixed_width_field(33, 34)} AS product, {_fixed_width_field(36, 70)} AS member, {_fixed_width_field(121, 121)} AS status,
           {_fixed_width_field(146, 153)} AS eff_date, {_fixed_width_field(162, 169)} AS term_date, {_fixed_width_field(172, 179)} AS dob,
           {_fixed_width_field(332, 336)} AS zip, {_fixed_width_field(862, 876)} AS umid
    FROM delivered WHERE feed = 'Upland'
),
xml_lines AS (
    SELECT *, regexp_extract(line, '<(\w+)', 1) AS element,
           regexp_full_match(line, '\s*<[^<>]+>((<[^<>]+>|[^<&]|&(lt|gt|apos|quot|amp);)*<[^<>]+>)?\s*')
           AND list_reduce(
               ['start'] || regexp_extract_all(line, '<[^<>]+>'),
               lambda open, tag: CASE
                   WHEN open IN ('', 'broken') THEN 'broken'
                   WHEN ends_with(tag, '/>') THEN if(open = 'start', '', open)
                   WHEN NOT starts_with(tag, '</')
                       THEN '</' || regexp_extract(tag, '\w+') || '>' || if(open = 'start', '', open)
                   WHEN starts_with(open, tag) THEN open[len(tag) + 1:]
                   ELSE 'broken'
               END
           ) = '' AS well_formed
    FROM delivered WHERE feed = 'Moorland'
),
moorland_policies AS (
    SELECT file_path, line_no, {_child("line", "PolNumber")} AS policy_number,
           {_child("line", "LineOfBusiness")} AS line_of_business, {_child("line", "ProductType")} AS product_type,
           {_child("line", "ProductCode")} AS product_code, {_child("line", "CarrierCode")} AS carrier_code,
           {_child("line", "PlanName")} AS plan_name, {_child("line", "PolicyStatus")} AS policy_status,
           {_child("line", "Jurisdiction")} AS jurisdiction, {_child("line", "EffDate")} AS eff_date,
           {_child("line", "IssueDate")} AS issue_date,
           nullif(regexp_extract(
               regexp_extract({_inner_xml(_inner_xml("line", "Life"), "Coverage")}, '<LifeParticipant[ />][^>]*'),
               ' PartyID="([^"]*)"', 1
           ), '') AS party_id
    FROM xml_lines WHERE well_formed AND element = 'Policy'
),
moorland_parties AS (
    SELECT file_path, line_no, nullif(regexp_extract(line, '<Party[^>]* id="([^"]*)"', 1), '') AS party_id,
           {_child("person", "FirstName")} AS first_name, {_child("person", "LastName")} AS last_name,
           {_child("person", "BirthDate")} AS birth_date, {_child("person", "Gender")} AS gender
    FROM (SELECT *, {_inner_xml("line", "Person")} AS person FROM xml_lines WHERE well_formed AND element = 'Party')
),
moorland_records AS (
    SELECT policy.*, first_name, last_name, birth_date,
           last_name IS NOT NULL AND birth_date IS NOT NULL AND eff_date IS NOT NULL AS complete,
           CASE WHEN starts_with(policy_number, 'MOO') THEN 'Rx (Part D)'
                WHEN product_type = 'ACCIDENT AND HEALTH' THEN 'Medicare Supplement' END AS coverage
    FROM moorland_policies policy
    LEFT JOIN (
        FROM moorland_parties QUALIFY row_number() OVER (PARTITION BY file_path, party_id ORDER BY line_no DESC) = 1
    ) USING (file_path, party_id)
)"""

FEED_BACKLOG_STATUS = f"""
WITH {FEEDS}, {DELIVERIES}
SELECT feed, cursor_file,
       (SELECT count(*) FROM deliveries WHERE feed = cursors.feed) AS deliveries,
       (SELECT count(*) FROM backlog WHERE feed = cursors.feed) AS backlog,
       (SELECT arg_min(file_path, sort_key) FROM backlog WHERE feed = cursors.feed) AS next_file,
       (SELECT arg_max(file_path, sort_key) FROM deliveries WHERE feed = cursors.feed) AS newest_file
FROM cursors"""

FEED_FILE_CATALOG = f"""
WITH {FEEDS}, {DELIVERIES}
SELECT file_path, feed, sort_key, row_number() OVER (PARTITION BY feed ORDER BY sort_key DESC) - 1 AS recency,
       file_path IN (SELECT file_path FROM backlog) AS in_backlog,
       (SELECT count(*) FROM feed_lines WHERE file_path = deliveries.file_path) AS line_count
FROM deliveries"""

SEARCH_FEED_ARCHIVE = """
SELECT file_path, recency, count(*) AS hit_lines, min(line_no) AS first_line_no
FROM (SELECT *, row_number() OVER (ORDER BY file_path DESC) - 1 AS recency FROM feed_files WHERE feed = 'Moorland')
JOIN feed_lines USING (file_path)
WHERE recency BETWEEN 59 AND 99 AND contains(line, 'DNTS')
GROUP BY ALL"""

READ_ALDER_FILES = f"WITH {FEEDS}, {RECORDS} SELECT * FROM alder_records"
READ_HAZEL_FILES = f"WITH {FEEDS}, {RECORDS} SELECT * FROM hazel_records"
READ_UPLAND_FILES = f"WITH {FEEDS}, {RECORDS} SELECT * FROM upland_records"
READ_MOORLAND_POLICIES = f"WITH {FEEDS}, {RECORDS} SELECT * FROM moorland_policies"
READ_MOORLAND_PARTIES = f"WITH {FEEDS}, {RECORDS} SELECT * FROM moorland_parties"

MOORLAND_INSURED_POLICIES = f"""
WITH {FEEDS}, {RECORDS}
SELECT file_path, line_no, policy_number, eff_date, first_name, last_name, birth_date, complete FROM moorland_records"""

MOORLAND_PRODUCT_CLASSES = f"""
WITH {FEEDS}, {RECORDS}
SELECT file_path, line_no, policy_number, product_type IS DISTINCT FROM 'ACCIDENT AND HEALTH' AS non_health,
       coalesce(product_type = 'ACCIDENT AND HEALTH' OR product_code = 'DNTS', false) AS health_or_dental, coverage
FROM moorland_records"""

QUARANTINE_BAD_LINES = rf"""
WITH {FEEDS}, {RECORDS},
malformed AS (
    SELECT file_path, line_no FROM csv_lines WHERE feed = 'Alder' AND len(cells) IS DISTINCT FROM 39
    UNION ALL SELECT file_path, line_no FROM hazel_lines WHERE coalesce(len(cells) != len(headings), true)
    UNION ALL SELECT file_path, line_no FROM xml_lines WHERE NOT well_formed
)
SELECT file_path, line_no, feed,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN malformed.line_no IS NOT NULL THEN 'malformed'
            WHEN feed = 'Upland' AND length(line) < 863 THEN 'short' END AS reason,
       line
FROM delivered LEFT JOIN malformed USING (file_path, line_no)
WHERE reason IS NOT NULL"""
