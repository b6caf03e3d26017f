"""DuckDB SQL for the hotspot queries. Compares all nearby point pairs by haversine distance."""

from kerbwatch.queries.common_sql import (
    FATAL_COUNT,
    FATAL_PCT,
    COLLISIONS_WITH_FEATURES,
    SERIOUS_COUNT,
    TOTAL_CASUALTIES,
    count,
    rounded_ratio,
)


def _haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({lat_b} - {lat_a}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({lon_b} - {lon_a}) / 2) ** 2
    )))"""


def _percent_of_cluster(*rate_columns: str) -> str:
    return ", ".join(
        f"{rounded_ratio(f'100 * round({name} * collision_count)', 'collision_count', 1)} AS {name}"
        for name in rate_columns
    )


RISK_POINTS = """
    (80 * fatal_count + 30 * serious_count + 2 * round(avg_danger_score * collision_count))
        * max(collision_count) OVER () + 10 * collision_count * collision_count
"""

WITH_HOTSPOTS = f"""
WITH RECURSIVE featured AS MATERIALIZED ({COLLISIONS_WITH_FEATURES}),
points AS MATERIALIZED (
    SELECT collision_index, collision_severity, latitude, longitude,
        row_number() OVER (ORDER BY collision_index) AS id, floor(latitude / 0.0046) AS band
    FROM featured WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
pairs AS MATERIALIZED (
    SELECT a.id AS i, b.id AS j, b.collision_severity,
        {_haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
    FROM (SELECT *, band + unnest([-1, 0, 1]) AS near FROM points) a
    JOIN points b ON a.near = b.band WHERE km <= 0.5
),
cores AS MATERIALIZED (SELECT i AS id FROM pairs GROUP BY i HAVING count(*) >= 5),
links AS MATERIALIZED (SELECT i, j FROM pairs WHERE i IN (FROM cores) AND j IN (FROM cores)),
reached(id, origin) AS (
    SELECT i, i FROM links GROUP BY i HAVING min(j) = i
    UNION
    SELECT j, origin FROM reached JOIN links ON i = id WHERE origin < j
),
numbered AS (
    SELECT id, dense_rank() OVER (ORDER BY min(origin)) - 1 AS number FROM reached GROUP BY id
),
members AS (SELECT i AS id, min(number) AS number FROM pairs JOIN numbered ON id = j GROUP BY i),
clustered AS MATERIALIZED (
    SELECT featured.*, coalesce(number, -1)::INT AS hotspot_cluster,
        CASE WHEN id IS NULL THEN 'unlocated' WHEN number IS NULL THEN 'noise'
            WHEN id IN (FROM cores) THEN 'core' ELSE 'border' END AS point_role
    FROM featured LEFT JOIN points USING (collision_index) LEFT JOIN members USING (id)
),
described AS (
    SELECT hotspot_cluster, count(*) AS collision_count, avg(latitude) AS center_lat,
        avg(longitude) AS center_lon, {FATAL_COUNT} AS fatal_count,
        {SERIOUS_COUNT} AS serious_count, {count("collision_severity = 3")} AS slight_count,
        avg(number_of_casualties) AS avg_casualties, {TOTAL_CASUALTIES} AS total_casualties,
        avg(speed_limit) AS avg_speed_limit, avg(is_dark) AS pct_dark,
        avg(is_wet_surface) AS pct_wet, avg(is_rural) AS pct_rural,
        avg(danger_score) AS avg_danger_score, max(latitude) - min(latitude) AS lat_spread,
        max(longitude) - min(longitude) AS lon_spread, fatal_count / count(*) AS fatality_rate,
        (fatal_count + serious_count) / count(*) AS serious_rate
    FROM clustered WHERE hotspot_cluster >= 0 GROUP BY hotspot_cluster
),
scored AS (
    SELECT *, {rounded_ratio(RISK_POINTS, "collision_count * max(collision_count) OVER ()", 2)}
        AS risk_score
    FROM described
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY risk_score DESC, hotspot_cluster)::INT AS risk_rank,
        CASE WHEN percent_rank() OVER by_score <= 0.5 THEN 'Low'
            WHEN percent_rank() OVER by_score <= 0.8 THEN 'Medium'
            WHEN percent_rank() OVER by_score <= 0.95 THEN 'High' ELSE 'Critical' END AS risk_tier
    FROM scored WINDOW by_score AS (ORDER BY risk_score)
)
"""

COLLISION_NEIGHBOURS = f"""{WITH_HOTSPOTS}
SELECT collision_index, count(*) AS neighbours,
    {count("pairs.collision_severity = 1")} AS fatal_neighbours,
    min(km) FILTER (i <> j) AS nearest_km
FROM points JOIN pairs ON id = i GROUP BY collision_index
"""

HOTSPOT_CLUSTERING = f"""{WITH_HOTSPOTS}
SELECT collision_index, hotspot_cluster, point_role FROM clustered
"""

HOTSPOT_COVERAGE = f"""{WITH_HOTSPOTS}
SELECT count(*) AS total_collisions, {count("point_role <> 'unlocated'")} AS located,
    (SELECT count(*) FROM described) AS n_clusters, {count("hotspot_cluster >= 0")} AS clustered,
    {count("point_role = 'noise'")} AS noise,
    100e0 * (located - noise) / nullif(located, 0) AS clustered_pct
FROM clustered
"""

HOTSPOT_CLUSTER_STATS = f"{WITH_HOTSPOTS} SELECT * FROM described"

HOTSPOT_EXTENT = f"""{WITH_HOTSPOTS}
SELECT hotspot_cluster, center_lat, center_lon, collision_count, avg(km) AS mean_distance_km,
    max(km) AS radius_km
FROM (
    SELECT *, {_haversine_km("latitude", "longitude", "center_lat", "center_lon")} AS km
    FROM clustered JOIN described USING (hotspot_cluster)
) GROUP BY ALL
"""

HOTSPOT_RISK_RANKING = f"""{WITH_HOTSPOTS}
SELECT hotspot_cluster, collision_count, risk_score, risk_rank, risk_tier FROM ranked
"""

TOP_HOTSPOTS = f"""{WITH_HOTSPOTS}
SELECT risk_rank, hotspot_cluster, collision_count, total_casualties, fatal_count, serious_count,
    {_percent_of_cluster("fatality_rate", "serious_rate")}, risk_score, risk_tier, center_lat,
    center_lon, avg_speed_limit, {_percent_of_cluster("pct_dark", "pct_wet", "pct_rural")}
FROM ranked WHERE risk_rank <= 20
"""

HOTSPOT_RISK_PROFILE = f"""{WITH_HOTSPOTS}
SELECT count(*) AS total_clusters, sum(collision_count)::BIGINT AS total_collisions_in_clusters,
    sum(fatal_count)::BIGINT AS total_fatalities_in_clusters,
    {rounded_ratio("sum(collision_count)", "count(*)", 1)} AS avg_cluster_size,
    max(collision_count) AS max_cluster_size,
    {rounded_ratio("sum(round(100 * risk_score))", "100 * count(*)", 2)} AS avg_risk_score,
    max(risk_score) AS max_risk_score,
    {rounded_ratio("100 * " + count("pct_rural > 0.5"), "count(*)", 1)} AS pct_clusters_rural,
    {rounded_ratio("100 * " + count("pct_dark > 0.3"), "count(*)", 1)} AS pct_clusters_dark_heavy,
    {count("risk_tier = 'Low'")} AS low_clusters,
    {count("risk_tier = 'Medium'")} AS medium_clusters,
    {count("risk_tier = 'High'")} AS high_clusters,
    {count("risk_tier = 'Critical'")} AS critical_clusters
FROM ranked HAVING count(*) > 0
"""

FORCE_HOTSPOT_SUMMARY = f"""{WITH_HOTSPOTS}
SELECT police_force, count(risk_rank) AS hotspot_collisions,
    count(DISTINCT risk_rank) AS hotspot_clusters,
    {count("hotspot_cluster >= 0 AND collision_severity = 1")} AS hotspot_fatalities,
    avg(risk_score) AS avg_risk_score, count(*) AS total_collisions,
    {rounded_ratio("100 * hotspot_collisions", "count(*)", 1)} AS hotspot_pct
FROM clustered LEFT JOIN ranked USING (hotspot_cluster)
WHERE police_force IS NOT NULL GROUP BY police_force HAVING hotspot_collisions > 0
"""

FORCE_TOP_HOTSPOTS = f"""{WITH_HOTSPOTS}
SELECT police_force,
    row_number() OVER (PARTITION BY police_force ORDER BY risk_rank)::INT AS force_rank,
    hotspot_cluster, risk_rank, risk_score, risk_tier, force_collisions, collision_count
FROM (SELECT police_force, hotspot_cluster, count(*) AS force_collisions FROM clustered GROUP BY ALL)
JOIN ranked USING (hotspot_cluster) WHERE police_force IS NOT NULL QUALIFY force_rank <= 10
"""

HOURLY_HOTSPOT_PATTERN = f"""{WITH_HOTSPOTS}
SELECT hour::INT AS hour, {count("hotspot_cluster >= 0")} AS hotspot_count,
    {count("hotspot_cluster < 0")} AS non_hotspot_count,
    {rounded_ratio("100 * hotspot_count", "hotspot_count + non_hotspot_count", 1)} AS hotspot_pct
FROM range(24) hours(hour) LEFT JOIN clustered USING (hour)
WHERE EXISTS (FROM cores) GROUP BY hour
"""

HOTSPOT_TIER_FATALITY = f"""{WITH_HOTSPOTS}
SELECT coalesce(risk_tier, 'No_Cluster') AS risk_tier, count(DISTINCT risk_rank) AS n_clusters,
    count(*) AS collision_count, {FATAL_COUNT} AS fatal_count, {FATAL_PCT} AS fatal_pct,
    fatal_pct / (SELECT nullif({FATAL_PCT}, 0) FROM collisions) AS ratio_to_overall
FROM clustered LEFT JOIN ranked USING (hotspot_cluster) GROUP BY risk_tier
"""

HOTSPOT_ANALYSIS_RUN = f"""{WITH_HOTSPOTS}
SELECT collision_index, hotspot_cluster, (hotspot_cluster >= 0)::INT AS is_in_hotspot,
    coalesce(collision_count, 0) AS cluster_collision_count,
    coalesce(fatality_rate, 0) AS cluster_fatality_rate,
    coalesce(serious_rate, 0) AS cluster_serious_rate, coalesce(risk_score, 0) AS cluster_risk_score,
    coalesce(risk_tier, 'No_Cluster') AS cluster_risk_tier
FROM clustered LEFT JOIN ranked USING (hotspot_cluster)
"""

DASHBOARD_HOTSPOT_PAGE = f"""{WITH_HOTSPOTS}
SELECT risk_rank, hotspot_cluster, risk_score, risk_tier, center_lat, center_lon, collision_count,
    fatal_count, (SELECT count(*) FROM ranked) AS total_clusters,
    (SELECT count(*) FROM ranked WHERE risk_tier = 'Critical') AS critical_clusters,
    (SELECT count(datetime) FROM clustered WHERE hotspot_cluster >= 0) AS hotspot_collisions,
    (SELECT 100 * avg((hotspot_cluster >= 0)::INT) FROM clustered WHERE datetime IS NOT NULL)
        AS hotspot_pct
FROM ranked WHERE risk_rank <= 100
"""
