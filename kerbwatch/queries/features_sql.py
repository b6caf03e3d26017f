"""DuckDB SQL equivalents of the feature queries."""

from kerbwatch.queries.common_sql import (
    CLIPPED_CASUALTIES,
    CLIPPED_VEHICLES,
    COLLISIONS_WITH_DATES,
    ROAD_FEATURES,
    TIME_FEATURES,
    count,
    rounded,
    nullify_missing,
)
from kerbwatch.sources.schemas import SITUATION

TEMPORAL_FEATURES = f"""
SELECT collision_index, hour, month,
    CASE WHEN hour <= 6 THEN 'Night' WHEN hour <= 12 THEN 'Morning'
        WHEN hour <= 18 THEN 'Afternoon' WHEN hour <= 23 THEN 'Evening' END AS time_of_day,
    ['Winter', 'Spring', 'Summer', 'Autumn'][(month + 2) // 3] AS season,
    {TIME_FEATURES},
    {rounded("sin(2 * pi() * month / 12)", 9)} AS month_sin,
    {rounded("cos(2 * pi() * month / 12)", 9)} AS month_cos
FROM ({COLLISIONS_WITH_DATES})
"""

ROAD_CONDITION_FEATURES = f"""
SELECT collision_index,
    CASE WHEN speed_limit < 1 THEN NULL WHEN speed_limit <= 20 THEN 'Low'
        WHEN speed_limit <= 40 THEN 'Medium' WHEN speed_limit <= 60 THEN 'High'
        WHEN speed_limit <= 100 THEN 'Very_High' END AS speed_risk,
    {ROAD_FEATURES}
FROM ({nullify_missing("collisions")})
"""


def _grid_bin(column: str) -> str:
    """Return SQL for a coordinate's grid bin, using integer nanodegrees for exact bin edge comparisons."""
    value = f"round({column} * 1e9)::HUGEINT"
    low = f"min({value}) OVER ()"
    high = f"max({value}) OVER ()"
    return f"""CASE WHEN {column} IS NULL THEN NULL WHEN {low} = {high} THEN 9
        ELSE greatest(20 * ({value} - {low}) - 1, 0) // ({high} - {low}) END::INT"""


LOCATION_FEATURES = f"""
SELECT collision_index,
    sqrt(((latitude - 53.5) * 111) ** 2 + ((longitude + 1.5) * 111 * cos(radians(53.5))) ** 2)
        AS dist_from_center_km,
    {_grid_bin("latitude")} AS lat_bin, {_grid_bin("longitude")} AS lon_bin
FROM ({nullify_missing("collisions", finite=True)})
"""

VEHICLE_AGGREGATES = f"""
SELECT collision_index, summary.* EXCLUDE (collision_index)
FROM collisions LEFT JOIN (
    SELECT collision_index, avg(age_of_driver) AS avg_driver_age,
        min(age_of_driver) AS min_driver_age, max(engine_capacity_cc) AS max_engine_cc,
        avg(age_of_vehicle) AS avg_vehicle_age,
        ({count("vehicle_type IN (1, 2, 3, 4, 5, 23, 97)")} > 0)::INT AS has_motorcycle,
        ({count("vehicle_type BETWEEN 20 AND 22")} > 0)::INT AS has_hgv,
        ({count("vehicle_type = 1")} > 0)::INT AS has_pedestrian_cycle,
        max(escooter_flag) AS escooter_involved,
        ({count("skidding_and_overturning > 0")} > 0)::INT AS skid_event
    FROM ({CLIPPED_VEHICLES}) GROUP BY collision_index
) summary USING (collision_index)
"""

CASUALTY_AGGREGATES = f"""
SELECT collision_index, summary.* EXCLUDE (collision_index)
FROM collisions LEFT JOIN (
    SELECT collision_index, avg(age_of_casualty) AS avg_casualty_age,
        min(age_of_casualty) AS min_casualty_age,
        {count("casualty_class = 3")} AS pedestrian_count,
        {count("casualty_class = 1")} AS driver_casualty_count,
        ({count("age_of_casualty < 16")} > 0)::INT AS has_child_casualty,
        ({count("age_of_casualty >= 65")} > 0)::INT AS has_elderly_casualty,
        {count("casualty_severity = 1")} AS fatal_casualty_count,
        {count("casualty_severity = 2")} AS serious_casualty_count
    FROM ({CLIPPED_CASUALTIES}) GROUP BY collision_index
) summary USING (collision_index)
"""

SCENARIO_FEATURES = f"""
SELECT scenario_id, {", ".join(SITUATION.names)}, {TIME_FEATURES}, {ROAD_FEATURES},
    coalesce(police_attended, 2) AS did_police_officer_attend_scene_of_accident,
    coalesce(engine_cc, 1600) AS max_engine_cc,
    coalesce(casualty_age, 35)::DOUBLE AS avg_casualty_age, avg_casualty_age AS min_casualty_age,
    coalesce(driver_age, 40)::DOUBLE AS avg_driver_age, avg_driver_age AS min_driver_age,
    coalesce(vehicle_age, 8)::DOUBLE AS avg_vehicle_age,
    (has_motorcycle IS TRUE)::INT AS has_motorcycle, (has_hgv IS TRUE)::INT AS has_hgv,
    0 AS has_pedestrian_cycle, 0 AS escooter_involved, 0 AS skid_event,
    (has_pedestrian IS TRUE)::INT AS pedestrian_count, 1 AS driver_casualty_count,
    (avg_casualty_age < 16)::INT AS has_child_casualty,
    (avg_casualty_age >= 65)::INT AS has_elderly_casualty,
    53.5e0 AS latitude, -1.5e0 AS longitude, 0e0 AS dist_from_center_km,
    5e0 * danger_score AS cluster_risk_score, 0 AS is_in_hotspot
FROM (SELECT *, 0 AS junction_detail FROM scenarios)
"""
