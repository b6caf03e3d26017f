"""DuckDB SQL fragments shared by several queries."""

from collections.abc import Iterable

from kerbwatch.sources.schemas import DOUBLE, TABLE_SCHEMAS, TEXT

RECORD_TABLES = ("collisions", "vehicles", "casualties")


def union(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def rounded(value: str, digits: int) -> str:
    """Return SQL that rounds a double using half-even rounding."""
    return f"(round_even(({value})::DOUBLE * 1e{digits}, 0) / 1e{digits})"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for a ratio of integers, rounding exact ties to even."""
    return f"(round_even(({numerator}) * 1e{digits} / nullif({denominator}, 0), 0) / 1e{digits})"


def count(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def label_of(field: str) -> str:
    """Return SQL that looks up a coded column's label, defaulting to 'Unknown'."""
    lookup = (
        f"SELECT label FROM code_labels WHERE field_name = '{field}' AND code = {field}"
    )
    return f"coalesce(({lookup}), 'Unknown')"


def clipped(column: str, low: int, high: int) -> str:
    """Return SQL that clips a column to ``[low, high]``, preserving its name and nulls."""
    return f"if({column} IS NULL, NULL, least(greatest({column}, {low}), {high})) AS {column}"


def nullify_missing(table: str, finite: bool = False) -> str:
    """Return a SELECT that replaces -1, NaN and, if ``finite`` is set, infinities with null."""
    is_invalid = "NOT isfinite({0})" if finite else "isnan({0})"
    templates = {
        TEXT: '"{0}"',
        DOUBLE: f"if({is_invalid}, NULL, nullif({{0}}, -1)) AS {{0}}",
    }
    columns = [
        templates.get(field.dataType, "nullif({0}, -1) AS {0}").format(field.name)
        for field in TABLE_SCHEMAS[table]
    ]
    return f"SELECT {', '.join(columns)} FROM {table}"


FATAL_COUNT = count("collision_severity = 1")
SERIOUS_COUNT = count("collision_severity = 2")
FATAL_PCT = f"100e0 * {FATAL_COUNT} / nullif(count(*), 0)"
SERIOUS_PCT = f"100e0 * {SERIOUS_COUNT} / nullif(count(*), 0)"
TOTAL_CASUALTIES = "coalesce(sum(number_of_casualties), 0)::BIGINT"

COLLISIONS_WITH_DATES = rf"""
SELECT *, hour(datetime)::INT AS hour, month(datetime)::INT AS month, week(datetime)::INT AS week
FROM (
    SELECT *, "date" + if(
        regexp_full_match("time", '\d\d?:\d\d?'), try_strptime("time", '%H:%M')::TIME, NULL
    ) AS datetime
    FROM (
        SELECT * REPLACE (if(
            regexp_full_match("date", '\d\d?/\d\d?/\d\d\d\d') AND "date" NOT LIKE '%0000',
            try_strptime("date", '%d/%m/%Y')::DATE, NULL
        ) AS "date")
        FROM ({nullify_missing("collisions")})
    )
)
"""

TIME_FEATURES = f"""
    coalesce(hour IN (7, 8, 9, 16, 17, 18), false)::INT AS is_rush_hour,
    coalesce(hour NOT BETWEEN 6 AND 21, false)::INT AS is_night,
    coalesce(day_of_week IN (1, 7), false)::INT AS is_weekend,
    is_weekend * is_night AS weekend_night,
    {rounded("sin(2 * pi() * hour / 24)", 9)} AS hour_sin,
    {rounded("cos(2 * pi() * hour / 24)", 9)} AS hour_cos,
    {rounded("sin(2 * pi() * day_of_week / 7)", 9)} AS day_sin,
    {rounded("cos(2 * pi() * day_of_week / 7)", 9)} AS day_cos
"""

ROAD_FEATURES = """
    coalesce(speed_limit >= 60, false)::INT AS is_high_speed,
    coalesce(urban_or_rural_area = 2, false)::INT AS is_rural,
    coalesce(road_type = 6, false)::INT AS is_single_carriageway,
    coalesce(junction_detail <> 0, false)::INT AS is_at_junction,
    coalesce(first_road_class BETWEEN 1 AND 3, false)::INT AS is_major_road,
    coalesce(light_conditions BETWEEN 4 AND 7, false)::INT AS is_dark,
    coalesce(weather_conditions IN (2, 3, 5, 6, 7), false)::INT AS is_adverse_weather,
    coalesce(weather_conditions IN (2, 5), false)::INT AS is_raining,
    coalesce(road_surface_conditions BETWEEN 2 AND 5, false)::INT AS is_wet_surface,
    is_dark + is_adverse_weather + is_wet_surface + is_high_speed + is_rural AS danger_score,
    is_dark * is_rural AS dark_rural,
    is_high_speed * is_wet_surface AS high_speed_wet,
    is_rural * is_high_speed AS rural_high_speed
"""

COLLISIONS_WITH_FEATURES = (
    f"SELECT *, {TIME_FEATURES}, {ROAD_FEATURES} FROM ({COLLISIONS_WITH_DATES})"
)

CLIPPED_VEHICLES = f"""
SELECT * REPLACE (
    {clipped("age_of_driver", 16, 100)},
    {clipped("age_of_vehicle", 0, 80)},
    {clipped("engine_capacity_cc", 0, 10000)}
) FROM ({nullify_missing("vehicles")})
"""

CLIPPED_CASUALTIES = f"""
SELECT * REPLACE ({clipped("age_of_casualty", 0, 110)}) FROM ({nullify_missing("casualties")})
"""
