"""DuckDB reference queries that define the expected output of the ingestion jobs."""

from creditloom.columns import CATEGORY_COLUMNS, START_TIME
from creditloom.sources.exports import EXPORT_FIELDS
from creditloom.sources.requests import REQUEST_FIELDS

_MISSING_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
_TIME_OF_DAY = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIME = rf"\d{{4}}-\d\d-\d\d([T ]{_TIME_OF_DAY}(\.\d{{1,6}})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"
_TIME_TEXT = f"trim({START_TIME}, ' ')"
_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

START_TIMESTAMP = rf"""
CASE WHEN regexp_full_match({_TIME_TEXT}, '{_ISO_TIME}') AND NOT starts_with({_TIME_TEXT}, '0000')
     THEN try_cast(regexp_replace({_TIME_TEXT}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
          - to_minutes(coalesce(60 * try_cast(regexp_extract({_TIME_TEXT}, '([+-]\d\d):\d\d$', 1) AS INT)
                                + try_cast(regexp_replace({_TIME_TEXT}, '.*([+-])\d\d:(\d\d)$', '\1\2') AS INT), 0))
END"""

PRESENT_AMOUNT = "CASE WHEN NOT isnan(amount) THEN amount END"


def _parse_integer_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


def _parse_decimal_sql(
    expr: str, pattern: str = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
) -> str:
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _fields(record: str) -> str:
    return f"""
[CASE WHEN text NOT IN {_MISSING_MARKERS} THEN text END
 FOR text IN [CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END
              FOR raw IN regexp_extract_all({record} || ',', '{_CSV_FIELD},', 1)]]"""


PARTNER_PAYMENTS = f"""
SELECT f[1] AS transaction_id, f[2]::BIGINT AS settlement_no, f[3] AS customer_id, f[4] AS branch_code,
       f[5] AS transaction_start_time, f[6]::DOUBLE AS amount, f[7]::DOUBLE AS fee, f[8]::BIGINT AS txn_value,
       f[9] AS currency_code, f[10]::BIGINT AS country_code, f[11]::BIGINT AS pricing_strategy,
       f[12] AS product_category, f[13] AS channel_id, f[14] AS provider_id, f[15]::DOUBLE AS reserved, f[16] AS memo
FROM (SELECT {_fields("record_text")} AS f FROM partner_records WHERE record_no > 1)"""

_EXPORT_FIELD_LISTS = f"""
SELECT file_name, regexp_full_match(line_text, '{_CSV_FIELD}(,{_CSV_FIELD}){{0,10}}') AS well_formed,
       {_fields("line_text")} AS f
FROM export_lines WHERE line_no > 1 AND line_text != ''"""

TYPED_EXPORT_LINES = f"""
SELECT file_name, {_parse_integer_sql("f[1]")} AS transaction_id, {_parse_integer_sql("f[2]")} AS customer_id,
       {_parse_decimal_sql("f[3]")} AS amount, {_parse_integer_sql("f[4]")} AS txn_value, f[5] AS transaction_start_time,
       f[6] AS currency_code, f[7] AS country_code, f[8] AS product_category, f[9] AS channel_id,
       f[10] AS provider_id, f[11] AS pricing_strategy,
       well_formed AND (f[1] IS NULL) = (transaction_id IS NULL) AND (f[2] IS NULL) = (customer_id IS NULL)
           AND (f[3] IS NULL) = (amount IS NULL) AND (f[4] IS NULL) = (txn_value IS NULL) AS accepted
FROM ({_EXPORT_FIELD_LISTS})"""

ACCEPTED_EXPORT_PAYMENTS = (
    f"SELECT * EXCLUDE (file_name, accepted) FROM ({TYPED_EXPORT_LINES}) WHERE accepted"
)

PAYMENTS_WITHOUT_MARKERS = f"""
SELECT transaction_id, customer_id, {PRESENT_AMOUNT} AS amount, txn_value,
       {", ".join(f"CASE WHEN {c} NOT IN {_MISSING_MARKERS} THEN {c} END AS {c}" for c in (START_TIME, *CATEGORY_COLUMNS))}
FROM payments"""

EXPORT_COLUMN_TYPES = f"""
WITH header AS (SELECT file_name, unnest({list(EXPORT_FIELDS)}) AS column_name, unnest(range(1, 12))::INT AS position
                FROM export_lines WHERE line_no = 1),
cells AS (SELECT file_name, unnest(f) AS text, generate_subscripts(f, 1) AS position
          FROM ({_EXPORT_FIELD_LISTS}) WHERE well_formed)
SELECT file_name, column_name, header.position,
       CASE WHEN count(text) = 0 THEN 'double' WHEN count({_parse_integer_sql("text")}) = count(text) THEN 'bigint'
            WHEN count({_parse_decimal_sql("text")}) = count(text) THEN 'double' ELSE 'string' END AS inferred_type,
       count(text) AS present_count
FROM header LEFT JOIN cells USING (file_name, position) GROUP BY ALL"""

PARSED_START_TIMES = rf"""
WITH parsed AS (
    SELECT transaction_id, {START_TIME} AS text, {START_TIMESTAMP} AS iso,
           CASE WHEN regexp_full_match({_TIME_TEXT}, '\d\d/\d\d/\d{{4}} {_TIME_OF_DAY}')
                THEN try_strptime({_TIME_TEXT}, '%m/%d/%Y %H:%M:%S') END AS other
    FROM payments)
SELECT transaction_id, coalesce(iso, other) AS start_time,
       CASE WHEN text IS NULL THEN 'missing' WHEN iso IS NOT NULL THEN 'iso'
            WHEN other IS NOT NULL THEN 'second_format' ELSE 'unreadable' END AS status
FROM parsed"""

_JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_FIELD_TEXTS = ", ".join(
    f"texts[list_position(names, '{field.name}')] AS {field.name}"
    for field in REQUEST_FIELDS
)
_FIELD_VALUES = ", ".join(
    (
        f"if({_parse_decimal_sql(field.name, _JSON_NUMBER)} % 1 = 0, try_cast({field.name} AS BIGINT), NULL) AS {field.column}"
        if field.integer
        else f"{_parse_decimal_sql(field.name, _JSON_NUMBER)} AS {field.column}"
    )
    for field in REQUEST_FIELDS
)
_FIELD_FAILURES = ", ".join(
    f"CASE WHEN {field.column} IS NULL AND ({field.required} OR {field.name} IS NOT NULL) THEN '{field.name}' END"
    for field in REQUEST_FIELDS
)

VALIDATED_REQUESTS = f"""
WITH objects AS (SELECT request_id, if(json_valid(body) AND regexp_matches(body, '^\\s*[{{]'), body, NULL) AS o
                 FROM score_requests),
members AS (SELECT *, list_reverse(json_keys(o)) AS names, list_reverse(json_extract_string(o, '$.*')) AS texts
            FROM objects),
typed AS (SELECT *, {_FIELD_VALUES} FROM (SELECT request_id, o, {_FIELD_TEXTS} FROM members)),
judged AS (SELECT *, if(o IS NULL, 'body', nullif(concat_ws(',', {_FIELD_FAILURES}), '')) AS failed_fields FROM typed)
SELECT request_id, failed_fields IS NULL AS is_valid, failed_fields,
       {", ".join(f"CASE WHEN is_valid THEN {field.column} END AS {field.column}" for field in REQUEST_FIELDS)}
FROM judged"""
