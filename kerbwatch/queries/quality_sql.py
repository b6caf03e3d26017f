"""DuckDB SQL for the validation, cleaning and profiling queries."""

from kerbwatch.operators.cleaning import CODED_COLUMNS
from kerbwatch.queries.common_sql import (
    CLIPPED_CASUALTIES,
    CLIPPED_VEHICLES,
    COLLISIONS_WITH_DATES,
    RECORD_TABLES,
    count,
    label_of,
    rounded_ratio,
    union,
    nullify_missing,
)
from kerbwatch.sources.schemas import COLLISIONS, DOUBLE, TABLE_SCHEMAS, TEXT

CHILD_TABLES = ("vehicles", "casualties")


def _invalid_values_sql(column: str, allowed: str) -> str:
    is_invalid = f"{column} NOT IN {allowed}"
    return f"{count(is_invalid)}, coalesce(list(DISTINCT {column} ORDER BY {column}) FILTER ({is_invalid}), [])"


def _with_labels(table: str, cleaned_sql: str) -> str:
    coded_columns = [
        name for name in CODED_COLUMNS if name in TABLE_SCHEMAS[table].names
    ]
    return f"SELECT *, {', '.join(f'{label_of(c)} AS {c}_label' for c in coded_columns)} FROM ({cleaned_sql})"


def _sparse_column_sql(field) -> str:
    is_missing = f'"{field.name}" IS NULL' + (
        f" OR isnan({field.name})" * (field.dataType == DOUBLE)
    )
    return f"SELECT '{field.name}' AS name FROM collisions HAVING 2 * {count(is_missing)} > count(*)"


COLLISION_CHECKS = f"""
SELECT check_name, if(violations = 0, 'pass', level) AS status, violations, offenders
FROM (
    SELECT 'non_empty', 'fail', (count(*) = 0)::BIGINT, []::VARCHAR[] FROM collisions
    UNION ALL
    SELECT 'unique_key', 'fail', count(*) - count(DISTINCT collision_index), [] FROM collisions
    UNION ALL
    SELECT 'severity_domain', 'fail', {_invalid_values_sql("collision_severity", "(1, 2, 3)")} FROM collisions
    UNION ALL
    SELECT 'gps_bounds', 'warn',
        count(*) - {count("latitude BETWEEN 49 AND 61 AND longitude BETWEEN -8 AND 2")}, []
    FROM collisions
    UNION ALL
    SELECT 'speed_domain', 'warn', {_invalid_values_sql("speed_limit", "(20, 30, 40, 50, 60, 70)")}
    FROM collisions
    UNION ALL
    SELECT 'sparse_columns', 'warn', count(*), coalesce(list(name ORDER BY name), [])
    FROM ({union(map(_sparse_column_sql, COLLISIONS))})
) checks(check_name, level, violations, offenders)
"""

CASUALTY_CHECKS = f"""
SELECT 'non_empty' AS check_name, if(count(*) > 0, 'pass', 'fail') AS status, count(*) AS amount,
    []::INT[] AS found_values
FROM casualties
UNION ALL
SELECT 'coverage', 'pass', count(DISTINCT collision_index), [] FROM casualties
UNION ALL
SELECT 'age_range', if(min(age_of_casualty) >= 0 AND max(age_of_casualty) <= 110, 'pass', 'warn'),
    {count("age_of_casualty NOT BETWEEN 0 AND 110")},
    if(count(age_of_casualty) > 0, [min(age_of_casualty), max(age_of_casualty)], [])
FROM casualties
UNION ALL
SELECT 'severity_domain', if(bool_or(casualty_severity NOT IN (1, 2, 3)), 'fail', 'pass'),
    {_invalid_values_sql("casualty_severity", "(1, 2, 3)")}
FROM casualties
"""

VEHICLE_CHECKS = f"""
SELECT 'non_empty' AS check_name, if(count(*) > 0, 'pass', 'fail') AS status, count(*) AS amount,
    NULL::INT AS min_value, NULL::INT AS max_value
FROM vehicles
UNION ALL
SELECT 'coverage', 'pass', count(DISTINCT collision_index), NULL, NULL FROM vehicles
UNION ALL
SELECT 'driver_age_range', if(count(age_of_driver) > 0, 'pass', 'unconfirmed'),
    count(age_of_driver), min(age_of_driver), max(age_of_driver)
FROM vehicles
UNION ALL
SELECT 'engine_capacity', if(max(engine_capacity_cc) <= 10000, 'pass', 'unconfirmed'),
    {count("engine_capacity_cc > 10000")}, min(engine_capacity_cc), max(engine_capacity_cc)
FROM vehicles
"""

JOIN_INTEGRITY = union(f"""
    SELECT '{child}' AS child_table, count(DISTINCT collision_index) AS child_keys,
        count(DISTINCT collision_index) FILTER (orphan) AS orphan_keys,
        {count("orphan")} AS orphan_rows, child_keys - orphan_keys AS covered_collisions,
        100e0 * covered_collisions / (SELECT nullif(count(*), 0) FROM collisions) AS coverage_pct,
        if(orphan_keys > 0, 'warn', 'pass') AS status
    FROM (
        SELECT *, collision_index NOT IN (SELECT collision_index FROM collisions) AS orphan
        FROM {child}
    )""" for child in CHILD_TABLES)

UNLINKED_KEYS = union(
    f"""
    SELECT '{child}' AS child_table, collision_index, 'orphan' AS problem, count(*) AS child_rows
    FROM {child} ANTI JOIN collisions USING (collision_index) GROUP BY collision_index
    UNION ALL
    SELECT '{child}', collision_index, 'uncovered', 0
    FROM collisions ANTI JOIN {child} USING (collision_index)"""
    for child in CHILD_TABLES
)

CLEAN_COLLISIONS = _with_labels("collisions", COLLISIONS_WITH_DATES)
CLEAN_VEHICLES = _with_labels("vehicles", CLIPPED_VEHICLES)
CLEAN_CASUALTIES = _with_labels("casualties", CLIPPED_CASUALTIES)


def _audit_column_sql(table: str, field) -> str:
    column = f'"{field.name}"'
    missing_code_count = (
        "0"
        if field.dataType == TEXT
        else f"(SELECT {count(f'{column} = -1')} FROM {table})"
    )
    is_integral = (
        f"coalesce(bool_and(isfinite({column}) AND {column} = floor({column})), true)"
    )
    return f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {missing_code_count}::BIGINT AS missing_codes,
        count(*) - count({column}) AS null_count, 2 * null_count > count(*) AS is_sparse,
        5 * null_count > 3 * count(*) AS too_sparse_to_model,
        count(DISTINCT {column}) + (null_count > 0)::INT <= 1 AS is_constant,
        {is_integral if field.dataType == DOUBLE else "NULL::BOOLEAN"} AS is_whole
    FROM known_{table}"""


COLUMN_CLEANING_AUDIT = f"""
WITH {", ".join(f"known_{table} AS ({nullify_missing(table)})" for table in RECORD_TABLES)}
{union(_audit_column_sql(table, field) for table in RECORD_TABLES for field in TABLE_SCHEMAS[table])}
"""


def _profile_column_sql(field) -> str:
    column = f'"{field.name}"'
    numeric_expr = f"{'NULL' if field.dataType == TEXT else column}::DOUBLE"
    return f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count({column}) AS non_null, count(*) - non_null AS null_count,
        {rounded_ratio("100 * null_count", "count(*)", 2)} AS null_pct,
        count(DISTINCT {column}) AS n_unique,
        {rounded_ratio("100 * n_unique", "count(*)", 2)} AS unique_pct,
        avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS std,
        min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
    FROM known"""


def _statistics_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS feature, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
        quantile_cont(x, 0.25) AS q25, median(x) AS median, quantile_cont(x, 0.75) AS q75
    FROM (SELECT {column}::DOUBLE AS x FROM known)"""


WITH_KNOWN_COLLISIONS = f"WITH known AS ({nullify_missing('collisions', finite=True)})"
COLUMN_PROFILE = (
    f"{WITH_KNOWN_COLLISIONS} {union(map(_profile_column_sql, COLLISIONS))}"
)
BASELINE_STATISTICS = f"{WITH_KNOWN_COLLISIONS} {union(_statistics_sql(f.name) for f in COLLISIONS if f.dataType != TEXT)}"
