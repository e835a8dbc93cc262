"""DuckDB reference queries for the jobs in ``rates``."""

from feedmend.plans.common_sql import parse_iso_date

_OBSERVATIONS = f"""
bodies AS (
    SELECT response_id, fetched_at, try_cast(body AS JSON) AS body FROM rate_responses WHERE status_code = 200
),
observations AS (
    SELECT response_id, fetched_at, (body ->> 'base') AS base, {parse_iso_date("day.key")} AS rate_date,
           quote.key AS symbol, (quote.value ->> '$')::DECIMAL(20, 10) AS rate
    FROM bodies, LATERAL json_each(body, '$.rates') day, LATERAL json_each(day.value) quote
    WHERE base IS NOT NULL AND rate_date IS NOT NULL AND rate IS NOT NULL
)"""

FLATTEN_RATE_HISTORY = f"""
WITH {_OBSERVATIONS}
SELECT response_id, rate_date, symbol, rate
FROM observations
WHERE base = 'USD' AND symbol IN ('USD', 'CAD') AND rate_date BETWEEN '2018-01-01' AND '2019-06-01'"""

UPSERT_DAILY_RATES = f"""
WITH {_OBSERVATIONS}
SELECT base, rate_date, symbol, last(rate ORDER BY fetched_at, response_id) AS rate,
       last(response_id ORDER BY fetched_at, response_id) AS response_id, count(DISTINCT rate) AS versions
FROM observations GROUP BY base, rate_date, symbol"""

# Used to quote every number in a JSON body, which preserves its original text.
_STRING_OR_NUMBER = r'("(?:[^"\\]|\\.)*")|(-?[0-9][-+.0-9eE]*)'

QUARANTINE_BAD_RATES = rf"""
WITH bodies AS (SELECT response_id, status_code, try_cast(body AS JSON) AS body FROM rate_responses),
judged AS (
    SELECT *, CASE WHEN status_code != 200 THEN 'failed'
                   WHEN json_type(body, '$.base') = 'VARCHAR' AND json_type(body, '$.rates') = 'OBJECT'
                        AND list_has_all(['OBJECT'], json_type(body, '$.rates.*'))
                        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(body, '$.rates.*.*'))
                   THEN NULL ELSE 'unreadable' END AS reason
    FROM bodies
),
readable AS (
    SELECT response_id, (body ->> 'base') AS base,
           regexp_replace(body, '{_STRING_OR_NUMBER}', concat('\1', chr(1), '\2', chr(1)), 'g')
               .replace(repeat(chr(1), 2), '').replace(chr(1), '"') AS quoted
    FROM judged WHERE reason IS NULL
),
entries AS (
    SELECT response_id, base, day.key AS day_key, quote.key AS symbol, (quote.value ->> '$') AS rate_text,
           CASE WHEN {parse_iso_date("day.key")} IS NULL THEN 'bad_day' WHEN rate_text IS NULL THEN 'no_rate'
                WHEN try_cast(rate_text AS DECIMAL(20, 10)) IS NULL THEN 'too_large' END AS reason
    FROM readable, LATERAL json_each(quoted, '$.rates') day, LATERAL json_each(day.value) quote
)
SELECT * FROM (FROM entries UNION ALL BY NAME SELECT response_id, reason FROM judged) WHERE reason IS NOT NULL"""
