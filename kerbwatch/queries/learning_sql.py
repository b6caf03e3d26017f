"""DuckDB SQL for class weights, the only training query whose result depends solely on the data."""

CLASS_WEIGHTS = """
SELECT collision_severity - 1 AS label,
    ['Fatal', 'Serious', 'Slight'][collision_severity] AS class_name, count(*) AS class_count,
    avg(count(*)) OVER () / count(*) AS class_weight
FROM collisions WHERE collision_severity BETWEEN 1 AND 3 GROUP BY collision_severity
"""
