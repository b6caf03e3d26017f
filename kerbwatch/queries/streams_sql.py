"""DuckDB SQL for the final output of the streaming jobs after all input is processed."""

from kerbwatch.queries.common_sql import (
    COLLISIONS_WITH_DATES,
    FATAL_COUNT,
    SERIOUS_COUNT,
    TOTAL_CASUALTIES,
)
from kerbwatch.queries.loading_sql import COLLISION_UPDATE_MERGE
from kerbwatch.queries.monitoring_sql import (
    PREDICTED_COUNTS,
    PREDICTION_ALERTS,
    WITH_ENTRIES,
)

STREAM_PREDICTION_ALERTS = f"""
SELECT * FROM ({PREDICTION_ALERTS}) JOIN (
    SELECT model_name, count(DISTINCT entry_id) AS total_predictions FROM prediction_log GROUP BY 1
) USING (model_name)
"""

STREAM_CLASS_SHARE = f"""{WITH_ENTRIES}
SELECT model_name, logged_at::DATE AS log_day, count(*) AS total_predictions, {PREDICTED_COUNTS},
    predicted_fatal / count(*) AS fatal_share, fatal_share > 0.1 AS high_fatal_alert,
    avg((prediction = actual)::INT) AS accuracy
FROM entries GROUP BY model_name, log_day
"""

STREAM_COLLISION_TOTALS = f"""
WITH merged AS ({COLLISION_UPDATE_MERGE})
SELECT police_force, date_trunc('month', datetime)::DATE AS month_start, count(*) AS collision_count,
    {FATAL_COUNT} AS fatal_count, {SERIOUS_COUNT} AS serious_count,
    {TOTAL_CASUALTIES} AS total_casualties
FROM (WITH collisions AS (FROM merged) {COLLISIONS_WITH_DATES})
WHERE police_force IS NOT NULL AND datetime IS NOT NULL GROUP BY police_force, month_start
"""
