"""DuckDB SQL equivalents of the ``csv_exchange`` queries."""


def _csv_fields_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    )"""


_FILES = rf"""(
    SELECT *, regexp_split_to_array(body, '\r?\n') AS lines, {_csv_fields_sql("lines[1]")} AS header,
        CASE dataset
            WHEN 'advertiser_ids' THEN ['advertiser_id']
            WHEN 'product_views' THEN ['advertiser_id', 'product_id', 'date']
            WHEN 'ads_views' THEN ['advertiser_id', 'product_id', 'type', 'date']
        END AS required
    FROM csv_objects
)"""

DATA_LINES = rf"""(
    SELECT *, {_csv_fields_sql("line")} AS fields, len(fields) = len(header) AS fits,
        nullif(fields[list_position(header, 'date')], '') AS date_text,
        CASE WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND date_text >= '0001' THEN try_cast(date_text[:10] AS DATE)
        END AS day
    FROM (SELECT object_key, dataset, uploaded_at, header, required, unnest(lines[2:]) AS line FROM {_FILES})
    WHERE line <> ''
)"""

PARSED_LINES = f"""(
    SELECT object_key, dataset, uploaded_at,
        CASE
            WHEN NOT list_has_all(header, required) THEN 'missing_column'
            WHEN NOT fits THEN 'field_count'
            WHEN dataset <> 'advertiser_ids' AND date_text IS NOT NULL AND day IS NULL THEN 'bad_date'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', nullif(fields[list_position(header, 'advertiser_id')], ''), NULL) AS advertiser_id,
        if(status = 'ok', nullif(fields[list_position(header, 'product_id')], ''), NULL) AS product_id,
        if(status = 'ok' AND dataset = 'ads_views', nullif(fields[list_position(header, 'type')], ''), NULL)
            AS type,
        if(status = 'ok', day, NULL) AS date
    FROM {DATA_LINES}
    WHERE required IS NOT NULL
)"""

EXPORT_LOGS_CSV = """
SELECT 'ads_views' AS dataset, nullif(advertiser_id, '') AS advertiser_id,
    nullif(product_id, '') AS product_id, nullif(type, '') AS type, date
FROM ads_views
UNION ALL
SELECT 'product_views', nullif(advertiser_id, ''), nullif(product_id, ''), NULL, date FROM product_views
UNION ALL
SELECT 'advertiser_ids', advertiser_id, NULL, NULL, NULL FROM advertiser_ids WHERE advertiser_id <> ''
"""

INGEST_CSV_LOGS = f"SELECT * EXCLUDE (uploaded_at) FROM {PARSED_LINES} WHERE dataset <> 'advertiser_ids'"

VALIDATE_CSV_OBJECTS = f"""
SELECT object_key, coalesce(n, 0) AS data_lines, coalesce(bad, 0) AS bad_lines, body LIKE ',%' AS has_index,
    CASE
        WHEN body = '' THEN 'empty'
        WHEN required IS NULL THEN 'unknown_dataset'
        WHEN NOT list_has_all(header, required) THEN 'missing_column'
        WHEN bad > 0 THEN 'bad_lines'
        ELSE 'ok'
    END AS verdict,
    nullif(min(object_key) OVER (PARTITION BY dataset, body), object_key) AS copy_of
FROM {_FILES} LEFT JOIN (
    SELECT object_key, count(*) AS n, count(*) FILTER (NOT fits OR date_text IS NOT NULL AND day IS NULL) AS bad
    FROM {DATA_LINES}
    GROUP BY ALL
) USING (object_key)
"""
