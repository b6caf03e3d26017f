"""DuckDB SQL for the dashboard and report queries."""

from kerbwatch.operators.correlation import REPORT_VARIABLES
from kerbwatch.operators.facets import LABEL_FACETS
from kerbwatch.operators.rates import CONDITION_FIELDS, RISK_FLAGS
from kerbwatch.queries.common_sql import (
    CLIPPED_CASUALTIES,
    FATAL_COUNT,
    FATAL_PCT,
    COLLISIONS_WITH_FEATURES,
    SERIOUS_COUNT,
    SERIOUS_PCT,
    TOTAL_CASUALTIES,
    count,
    label_of,
    union,
)

WITH_FEATURES = f"WITH featured AS MATERIALIZED ({COLLISIONS_WITH_FEATURES})"
FATAL_AGGREGATES = f"count(*) AS collision_count, {FATAL_COUNT} AS fatal_count, {FATAL_PCT} AS fatal_pct"

HEADLINE_KPIS = f"""{WITH_FEATURES}
SELECT count(*) AS total_collisions, {FATAL_COUNT} AS fatal_count, {SERIOUS_COUNT} AS serious_count,
    count(*) - fatal_count - serious_count AS slight_count, {TOTAL_CASUALTIES} AS total_casualties,
    {FATAL_PCT} AS fatal_pct, {SERIOUS_PCT} AS serious_pct
FROM featured HAVING count(*) > 0
"""

SEVERITY_DISTRIBUTION = f"""{WITH_FEATURES}
SELECT {label_of("collision_severity")} AS severity_label, count(*) AS collision_count,
    100e0 * count(*) / (SELECT count(*) FROM collisions) AS share_pct
FROM featured GROUP BY 1
"""

HOURLY_FATAL_RATE = f"""{WITH_FEATURES}
SELECT hour, {FATAL_AGGREGATES}, row_number() OVER (ORDER BY count(*) DESC, hour) = 1 AS is_peak,
    row_number() OVER (ORDER BY fatal_pct DESC, hour) = 1 AS is_deadliest
FROM featured WHERE hour IS NOT NULL GROUP BY hour
"""

WEEKDAY_COLLISIONS = """
SELECT day_of_week,
    if(day_of_week > 0, ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day_of_week], NULL)
        AS day_name,
    count(*) AS collision_count
FROM collisions WHERE day_of_week <> -1 GROUP BY day_of_week
"""

MONTHLY_TREND = f"""{WITH_FEATURES}
SELECT month, count(*) AS collision_count, {FATAL_COUNT} AS fatal_count
FROM featured WHERE month IS NOT NULL GROUP BY month
"""


def _severity_rates_sql(group_key: str) -> str:
    return f"""{WITH_FEATURES}
    SELECT {group_key}, count(*) AS collision_count, {FATAL_PCT} AS fatal_pct, {SERIOUS_PCT} AS serious_pct
    FROM featured WHERE {group_key} IS NOT NULL GROUP BY {group_key}"""


SPEED_LIMIT_SEVERITY = _severity_rates_sql("speed_limit")
DANGER_SCORE_SEVERITY = _severity_rates_sql("danger_score")


def _fatal_rates_sql(label_exprs: dict[str, str], predicate: str) -> str:
    return WITH_FEATURES + union(
        f"""SELECT '{field}' AS field_name, {label_expr} AS condition_label, {FATAL_AGGREGATES}
        FROM featured WHERE {predicate} GROUP BY 2"""
        for field, label_expr in label_exprs.items()
    )


CONDITION_LABELS = {field: label_of(field) for field in CONDITION_FIELDS}
CONDITION_FATAL_RATES = _fatal_rates_sql(CONDITION_LABELS, "true")
DASHBOARD_CONDITIONS_PAGE = _fatal_rates_sql(
    CONDITION_LABELS | {"danger_score": "danger_score::VARCHAR"}, "datetime IS NOT NULL"
)

FLAG_GROUPS = union(
    f"""SELECT '{name}' AS flag_name, {value} AS flag_value, count(*) AS collision_count,
        {FATAL_PCT} AS fatal_pct
    FROM featured WHERE {name} = {value}"""
    for name in RISK_FLAGS
    for value in (0, 1)
)
FLAG_FATAL_RATES = f"""{WITH_FEATURES}
SELECT *, row_number() OVER (ORDER BY fatal_pct NULLS LAST, flag_name, flag_value)::INT AS sort_order
FROM ({FLAG_GROUPS})
"""

FATAL_RATE_RATIOS = WITH_FEATURES + union(
    f"""SELECT '{comparison}' AS finding, {count(filter_a)} AS collisions_a, {count(filter_b)} AS collisions_b,
        100e0 * {count(f"collision_severity = 1 AND {filter_a}")} / nullif(collisions_a, 0) AS fatal_pct_a,
        100e0 * {count(f"collision_severity = 1 AND {filter_b}")} / nullif(collisions_b, 0) AS fatal_pct_b,
        fatal_pct_a / nullif(fatal_pct_b, 0) AS rate_ratio
    FROM featured"""
    for comparison, filter_a, filter_b in (
        ("night_vs_day", "hour NOT BETWEEN 6 AND 21", "hour BETWEEN 6 AND 21"),
        ("rural_vs_urban", "urban_or_rural_area = 2", "urban_or_rural_area = 1"),
        ("60_vs_20_mph", "speed_limit = 60", "speed_limit = 20"),
    )
)

ROAD_USER_FATAL_RATES = f"{WITH_FEATURES}, people AS ({CLIPPED_CASUALTIES})" + union(
    f"""SELECT '{road_user}' AS road_user, {FATAL_AGGREGATES},
        fatal_pct / (SELECT nullif({FATAL_PCT}, 0) FROM collisions) AS ratio_to_overall,
        avg(number_of_casualties) AS avg_casualties
    FROM featured WHERE collision_index IN (SELECT collision_index FROM {source_sql})"""
    for road_user, source_sql in {
        "hgv": "vehicles WHERE vehicle_type BETWEEN 20 AND 22",
        "motorcycle": "vehicles WHERE vehicle_type IN (1, 2, 3, 4, 5, 23, 97)",
        "pedal_cycle": "vehicles WHERE vehicle_type = 1",
        "escooter": "vehicles WHERE escooter_flag = 1",
        "pedestrian": "people WHERE casualty_class = 3",
        "child": "people WHERE age_of_casualty < 16",
        "elderly": "people WHERE age_of_casualty >= 65",
    }.items()
)

COMBINATION_COLUMNS = (
    "is_dark, is_adverse_weather, is_wet_surface, is_high_speed, is_rural"
)
CONDITION_COMBINATION_RISK = f"""{WITH_FEATURES}
SELECT * FROM (
    SELECT {COMBINATION_COLUMNS}, {FATAL_AGGREGATES}, rank() OVER (ORDER BY fatal_pct DESC)::INT AS risk_rank
    FROM featured GROUP BY {COMBINATION_COLUMNS}
) LEFT JOIN (
    SELECT {COMBINATION_COLUMNS}, police_force AS top_force, count(*) AS top_force_collisions
    FROM featured WHERE police_force IS NOT NULL GROUP BY {COMBINATION_COLUMNS}, police_force
    QUALIFY row_number() OVER (PARTITION BY {COMBINATION_COLUMNS} ORDER BY count(*) DESC, police_force) = 1
) USING ({COMBINATION_COLUMNS})
"""

FEATURE_CORRELATION = f"""{WITH_FEATURES},
cells AS (
    UNPIVOT (SELECT collision_index, {", ".join(REPORT_VARIABLES)} FROM featured)
    ON {", ".join(REPORT_VARIABLES)} INTO NAME feature VALUE x
),
square AS (
    SELECT feature_a, unnest({list(REPORT_VARIABLES)}) AS feature_b
    FROM (SELECT unnest({list(REPORT_VARIABLES)}) AS feature_a)
)
SELECT feature_a, feature_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM square LEFT JOIN (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b USING (collision_index) GROUP BY ALL
) USING (feature_a, feature_b)
"""

FACET_FILTER = f"""{WITH_FEATURES}
SELECT *, count(*) OVER () AS kept_total,
    100e0 * count(*) OVER () / (SELECT count(*) FROM collisions) AS kept_pct
FROM (
    SELECT collision_index, {", ".join(f"{label_of(name)} AS {name}_label" for name in LABEL_FACETS)},
        month, hour, speed_limit
    FROM featured
)
WHERE collision_severity_label IN ('Fatal', 'Serious')
    AND urban_or_rural_area_label IN ('Urban', 'Rural')
    AND first_road_class_label IN ('M road', 'A road', 'B road')
    AND weather_conditions_label IN ('Clear', 'Rain', 'Unknown')
    AND month BETWEEN 3 AND 11 AND hour BETWEEN 6 AND 21
    AND coalesce(speed_limit IN (30, 40, 60), true)
"""

LABEL_OPTIONS = union(
    f"SELECT DISTINCT '{facet}', {label_of(facet)}, 0 FROM featured"
    for facet in LABEL_FACETS
)
FACET_OPTIONS = f"""{WITH_FEATURES}
SELECT facet, option_text,
    row_number() OVER (PARTITION BY facet ORDER BY number, option_text)::INT AS sort_order
FROM (
    {LABEL_OPTIONS} UNION ALL
    SELECT DISTINCT 'speed_limit', speed_limit::VARCHAR, speed_limit
    FROM featured WHERE speed_limit IS NOT NULL
) choices(facet, option_text, number)
"""

DASHBOARD_OVERVIEW = WITH_FEATURES + union(
    f"""SELECT '{panel}' AS panel, bucket, {FATAL_AGGREGATES}, {SERIOUS_COUNT} AS serious_count,
        {TOTAL_CASUALTIES} AS total_casualties
    FROM (SELECT *, {bucket_expr}::VARCHAR AS bucket FROM featured WHERE datetime IS NOT NULL)
    WHERE bucket IS NOT NULL GROUP BY bucket"""
    for panel, bucket_expr in {
        "total": "'all'",
        "severity": label_of("collision_severity"),
        "hour": "hour",
        "month": "month",
        "day_of_week": "day_of_week",
        "speed_limit": "speed_limit",
    }.items()
)
