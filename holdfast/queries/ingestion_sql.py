"""DuckDB SQL for the results of `holdfast.queries.ingestion`."""

from holdfast.datasets import SHOP, TELCO
from holdfast.queries.common_sql import customers, entries, json_members, with_fields

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_HEADER_PATTERN = ",".join(f'({name}|"{name}")' for name in TELCO.header)
_IS_INTEGER = (
    "(regexp_full_match({0}, '-?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL)"
)
_IS_DECIMAL = r"regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')"
_TYPE_CHECKS = {"bigint": _IS_INTEGER, "double": _IS_DECIMAL, "string": "true"}

_LINES = rf"""
    WITH files AS (
        SELECT file_id,
               string_split_regex(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n|\r$')
                   AS texts,
               regexp_full_match(texts[1], '{_HEADER_PATTERN}') AS has_header
        FROM telco_files
    ), lines AS (
        SELECT file_id, CASE WHEN regexp_full_match(line || ',', '(({_FIELD_PATTERN}),)*') THEN [
                   if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)
               ] END AS fields
        FROM (SELECT file_id, unnest(texts[2:]) AS line FROM files WHERE has_header)
        WHERE line <> ''
    )"""

_FIELDS_BY_EXPR = {
    f"fields[{index}]": field for index, field in enumerate(TELCO.fields, start=1)
}
_HAS_VALID_TYPES = " AND ".join(
    f"({expr} = '' OR {_TYPE_CHECKS[field.type].format(expr)})"
    for expr, field in _FIELDS_BY_EXPR.items()
)
_TYPED_COLUMNS = ", ".join(
    f"if(is_good, try_cast(nullif({expr}, '') AS {field.type}), NULL) AS {field.column}"
    for expr, field in _FIELDS_BY_EXPR.items()
)

CSV_SCAN = f"""{_LINES}
    SELECT file_id, if(is_good, 'ok', 'bad_line') AS outcome, {_TYPED_COLUMNS}
    FROM (SELECT *, len(fields) = {len(TELCO.fields)} AND {_HAS_VALID_TYPES} AS is_good FROM lines)
    UNION ALL BY NAME
    SELECT file_id, 'bad_file' AS outcome FROM files WHERE NOT has_header"""

CSV_SCHEMA_INFERENCE = f"""{_LINES}
    SELECT field_name, column_no::INT AS column_no,
           count(*) FILTER (v = '') AS n_empty,
           count(*) FILTER ({_IS_INTEGER.format("v")}) AS n_integer,
           count(*) FILTER ({_IS_DECIMAL.format("v")}) - n_integer AS n_decimal,
           count(v) - n_empty - n_integer - n_decimal AS n_text,
           CASE WHEN n_text > 0 OR n_empty = count(v) THEN 'string'
                WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
    FROM unnest({TELCO.header}) WITH ORDINALITY header(field_name, column_no)
    LEFT JOIN (SELECT unnest(fields) AS v, generate_subscripts(fields, 1) AS column_no
               FROM lines WHERE len(fields) = {len(TELCO.fields)}) USING (column_no)
    GROUP BY 1, 2"""

CSV_EXPORT = f"""
    SELECT * REPLACE ({", ".join(f"nullif({c}, '') AS {c}" for c in SHOP.text_features)})
    FROM ({customers(SHOP)})"""

RECORDS_FROM_JSON = f"""
    SELECT DISTINCT request_id, {", ".join(SHOP.columns)}
    FROM ({with_fields("score_requests", SHOP.fields)})
    WHERE payload IN (SELECT payload FROM ({json_members("score_requests")}) WHERE key = 'Tenure')"""

PREDICTION_LOG_SCAN = f"""
    SELECT logged_at, {", ".join(TELCO.columns)}, prediction FROM ({entries(TELCO)})"""

TELCO_LATEST_UPSERT = f"""
    SELECT * FROM ({customers(TELCO)})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in TELCO.columns)}
    ) = 1"""
