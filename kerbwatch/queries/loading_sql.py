"""DuckDB SQL for the delivery and amendment ingestion queries."""

from kerbwatch.queries.common_sql import COLLISIONS_WITH_FEATURES, count
from kerbwatch.queries.features_sql import (
    CASUALTY_AGGREGATES,
    LOCATION_FEATURES,
    VEHICLE_AGGREGATES,
)
from kerbwatch.sources.schemas import DOUBLE, TABLE_SCHEMAS, TEXT

FIELD_AND_COMMA = '("(?:[^"]|"")*"|[^",]*),'


def _build_ingest_sql(record_kind: str, table: str) -> str:
    fields = list(enumerate(TABLE_SCHEMAS[table], start=1))
    type_patterns = {DOUBLE: r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"}
    bad_number_conditions = [
        f"""(f[{index}] IS NOT NULL AND (try_cast(f[{index}] AS {field.dataType.simpleString()}) IS NULL
            OR NOT regexp_full_match(f[{index}], '{type_patterns.get(field.dataType, r"[+-]?\d+")}')))"""
        for index, field in fields
        if field.dataType != TEXT
    ]
    cast_exprs = [
        f"try_cast(if(status = 'ok', f[{index}], NULL) AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in fields
    ]
    return f"""
    SELECT delivery_id, line_no, status, {", ".join(cast_exprs)}
    FROM (
        SELECT *, CASE
            WHEN len(f) <> {len(fields)} OR NOT regexp_full_match(line, '(?:{FIELD_AND_COMMA})*')
                THEN 'field_count'
            WHEN {" OR ".join(bad_number_conditions)} THEN 'bad_number'
            WHEN f[1] IS NULL THEN 'no_key' ELSE 'ok' END AS status
        FROM (
            SELECT *, regexp_replace(line_text, '\\r$', '') || ',' AS line, [
                nullif(nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), ''), 'NULL')
                FOR x IN regexp_extract_all(line, '{FIELD_AND_COMMA}', 1)
            ] AS f
            FROM delivery_lines WHERE record_kind = '{record_kind}' AND line_no <> 1
        ) WHERE line <> ','
    )"""


COLLISION_CSV_INGEST = _build_ingest_sql("collision", "collisions")
VEHICLE_CSV_INGEST = _build_ingest_sql("vehicle", "vehicles")
CASUALTY_CSV_INGEST = _build_ingest_sql("casualty", "casualties")

DELIVERY_GATE = f"""
SELECT delivery_id,
    {count("status = 'ok' AND kind = 'collision'")} AS collision_rows,
    {count("status = 'ok' AND kind = 'vehicle'")} AS vehicle_rows,
    {count("status = 'ok' AND kind = 'casualty'")} AS casualty_rows,
    {count("status <> 'ok'")} AS rejected_lines,
    collision_rows - count(DISTINCT own_key) AS duplicate_keys,
    {count("severity NOT IN (1, 2, 3)")} AS bad_severities,
    least(collision_rows, vehicle_rows, casualty_rows) > 0
        AND duplicate_keys + bad_severities = 0 AS accepted
FROM (SELECT DISTINCT delivery_id FROM delivery_lines) LEFT JOIN (
    SELECT delivery_id, status, 'collision' AS kind, collision_index AS own_key,
        collision_severity AS severity
    FROM ({COLLISION_CSV_INGEST})
    UNION ALL SELECT delivery_id, status, 'vehicle', NULL, NULL FROM ({VEHICLE_CSV_INGEST})
    UNION ALL
    SELECT delivery_id, status, 'casualty', NULL, casualty_severity FROM ({CASUALTY_CSV_INGEST})
) USING (delivery_id)
GROUP BY delivery_id
"""

COLLISION_UPDATE_MERGE = """
WITH winners AS (
    SELECT * EXCLUDE (amended_at) FROM collision_updates
    WHERE coalesce(collision_severity, 1) BETWEEN 1 AND 3
    QUALIFY row_number() OVER (
        PARTITION BY collision_index ORDER BY amended_at DESC, update_id DESC
    ) = 1
)
SELECT *, 'kept' AS merge_action FROM collisions ANTI JOIN winners USING (collision_index)
UNION ALL BY NAME
SELECT *, if(collision_index IN (SELECT collision_index FROM collisions), 'updated', 'inserted')
    AS merge_action
FROM winners
"""

FEATURE_MATRIX_REFRESH = f"""
WITH merged AS ({COLLISION_UPDATE_MERGE}), earlier AS ({COLLISIONS_WITH_FEATURES})
SELECT collision_index, merge_action, rebuilt.* EXCLUDE (collision_index),
    earlier.danger_score AS old_danger_score
FROM merged JOIN (
    WITH collisions AS (FROM merged)
    SELECT collision_index, collision_severity, hour, danger_score, lat_bin, avg_driver_age,
        pedestrian_count
    FROM ({COLLISIONS_WITH_FEATURES})
    JOIN ({LOCATION_FEATURES}) USING (collision_index)
    JOIN ({VEHICLE_AGGREGATES}) USING (collision_index)
    JOIN ({CASUALTY_AGGREGATES}) USING (collision_index)
) rebuilt USING (collision_index)
LEFT JOIN earlier USING (collision_index)
"""
