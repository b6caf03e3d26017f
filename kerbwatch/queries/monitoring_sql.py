"""DuckDB SQL for the model quality, drift, alert and run tracking queries."""

from kerbwatch.operators.tracking import COMPARISON_COLUMNS
from kerbwatch.queries.common_sql import (
    COLLISIONS_WITH_DATES,
    count,
    rounded,
    rounded_ratio,
    union,
)
from kerbwatch.queries.monitoring import RELEASE_FEATURES
from kerbwatch.sources.schemas import REQUEST, RUN_METRICS

WITH_ENTRIES = (
    "WITH entries AS MATERIALIZED (SELECT DISTINCT ON (entry_id) * FROM prediction_log)"
)
PREDICTED_COUNTS = f"""
    {count("prediction = 0")} AS predicted_fatal, {count("prediction = 1")} AS predicted_serious,
    {count("prediction = 2")} AS predicted_slight
"""

WITH_CLASS_SCORES = f"""{WITH_ENTRIES},
known AS (FROM entries WHERE actual IS NOT NULL),
classes AS (
    SELECT model_name, label, {count("actual = label")} AS support,
        {count("actual = label AND prediction = label")} AS correct,
        coalesce(correct / nullif({count("prediction = label")}, 0), 0) AS precision_score,
        coalesce(correct / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score
    FROM (SELECT DISTINCT model_name, unnest([actual, prediction]) AS label FROM known)
    JOIN known USING (model_name) GROUP BY model_name, label
)
"""

CLASSIFIER_METRICS = f"""{WITH_CLASS_SCORES}
SELECT model_name, sum(support)::BIGINT AS n_labelled, sum(correct) / n_labelled AS accuracy,
    weighted_avg(f1_score, support) AS f1_weighted, avg(f1_score) AS f1_macro,
    weighted_avg(precision_score, support) AS precision_weighted,
    weighted_avg(recall_score, support) AS recall_weighted
FROM classes GROUP BY model_name
"""

CLASSIFIER_CLASS_REPORT = f"""{WITH_CLASS_SCORES}
SELECT model_name,
    if(label BETWEEN 0 AND 2, ['Fatal', 'Serious', 'Slight'][label + 1], label::VARCHAR) AS class_name,
    precision_score, recall_score, f1_score, support
FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

CONFUSION_MATRIX = f"""{WITH_ENTRIES},
used AS (FROM entries WHERE actual BETWEEN 0 AND 2 AND prediction BETWEEN 0 AND 2)
SELECT model_name, actual, ['Fatal', 'Serious', 'Slight'][actual + 1] AS actual_name,
    {PREDICTED_COUNTS}
FROM (SELECT DISTINCT model_name, unnest([0, 1, 2]) AS actual FROM used)
LEFT JOIN used USING (model_name, actual) GROUP BY model_name, actual
"""

CLASSIFIER_ROC_AUC = f"""{WITH_ENTRIES},
scores AS (
    SELECT model_name, actual, unnest([0, 1, 2]) AS label,
        unnest([probabilities.fatal, probabilities.serious, probabilities.slight]) AS score
    FROM entries WHERE actual BETWEEN 0 AND 2 AND NOT (
        isnan(probabilities.fatal) OR isnan(probabilities.serious) OR isnan(probabilities.slight)
    )
),
midranks AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM scores WINDOW rising AS (PARTITION BY model_name, label ORDER BY score)
),
areas AS (
    SELECT model_name, label, {count("actual = label")} AS n,
        (sum(midrank) FILTER (actual = label) - n * (n + 1) / 2) / nullif(n * (count(*) - n), 0) AS auc
    FROM midranks GROUP BY model_name, label
)
SELECT model_name, sum(n)::BIGINT AS n_scored, max(auc) FILTER (label = 0) AS auc_fatal,
    max(auc) FILTER (label = 1) AS auc_serious, max(auc) FILTER (label = 2) AS auc_slight,
    if(min(n) > 0, weighted_avg(auc, n), NULL) AS auc_weighted
FROM areas GROUP BY model_name
"""

PREDICTION_SUMMARY = f"""{WITH_ENTRIES}
SELECT model_name, count(*) AS total_predictions, {PREDICTED_COUNTS},
    first(logged_at ORDER BY entry_id) AS first_prediction,
    last(logged_at ORDER BY entry_id) AS last_prediction, count(actual) AS samples_with_actual,
    {rounded_ratio(count("prediction = actual"), "count(actual)", 4)} AS accuracy
FROM entries GROUP BY model_name
"""

PREDICTION_ALERTS = f"""{WITH_ENTRIES}
SELECT model_name, max(entry_id) AS last_entry_id, count(*)::INT AS recent_count,
    {count("prediction = 0")}::INT AS recent_fatal, count(DISTINCT prediction)::INT AS recent_classes,
    count(*) = 100 AND recent_fatal > 10 AS high_fatal_alert,
    count(*) = 100 AND recent_classes = 1 AS single_class_alert
FROM (FROM entries QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY entry_id DESC) <= 100)
GROUP BY model_name
"""

PREDICTION_ALERT_HISTORY = f"""{WITH_ENTRIES},
judged AS (
    SELECT model_name, entry_id, logged_at, row_number() OVER latest AS place,
        count(*) OVER (PARTITION BY model_name) AS log_length,
        sum((prediction = 0)::INT) OVER latest > 10 AS high_fatal,
        min(prediction) OVER latest = max(prediction) OVER latest AS single_class
    FROM entries WINDOW latest AS (PARTITION BY model_name ORDER BY entry_id ROWS 99 PRECEDING)
),
raised AS (
    SELECT *, place - row_number() OVER (PARTITION BY model_name, alert ORDER BY place) AS stretch
    FROM (UNPIVOT judged ON high_fatal, single_class INTO NAME alert VALUE is_on)
    WHERE is_on AND place >= 100
)
SELECT model_name, alert, min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id,
    count(*) AS n_entries, arg_min(logged_at, entry_id) AS raised_at,
    bool_or(place = log_length) AS still_on
FROM raised GROUP BY model_name, alert, stretch
"""

PREDICTION_LOG_EXPORT = f"""{WITH_ENTRIES}
SELECT entry_id, logged_at, model_name, prediction, actual, probabilities.fatal AS prob_fatal,
    probabilities.serious AS prob_serious, probabilities.slight AS prob_slight,
    {", ".join(f"features.{name} AS feat_{name}" for name in [*REQUEST.names, "note"])}
FROM entries
"""


def _nan_to_null(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def _unpivot_features(feature_names, prefix: str = "") -> str:
    values_sql = ", ".join(
        _nan_to_null(f"nullif({prefix}{name}, -1)::DOUBLE") for name in feature_names
    )
    return f"unnest({list(feature_names)}) AS feature, unnest([{values_sql}]) AS x"


def build_drift_tests_sql(samples_sql: str) -> str:
    """Build SQL for a two-sample Kolmogorov-Smirnov test per ``part`` and ``feature``.

    ``samples_sql`` must return the columns ``part``, ``feature``, ``is_current`` and ``x``.
    """
    return f"""
    SELECT part, feature, n_reference, n_current, {rounded("d", 4)} AS ks_statistic,
        {rounded("p", 6)} AS p_value, p < 0.05 AS drifted
    FROM (
        SELECT *, CASE WHEN z < 0.05 THEN 1 WHEN z >= 0.05 THEN
            2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 400)]) END AS p
        FROM (
            SELECT part, feature, max(n) AS n_reference, max(m) AS n_current,
                if(least(n_reference, n_current) >= 10, max(abs(i / n - j / m)), NULL) AS d,
                d * sqrt(n_reference * n_current / greatest(n_reference + n_current, 1)) AS z
            FROM (
                SELECT part, feature,
                    count(x) FILTER (NOT is_current) OVER (whole ORDER BY x) AS i,
                    count(x) FILTER (is_current) OVER (whole ORDER BY x) AS j,
                    count(x) FILTER (NOT is_current) OVER whole AS n,
                    count(x) FILTER (is_current) OVER whole AS m
                FROM ({samples_sql}) WINDOW whole AS (PARTITION BY part, feature)
            ) GROUP BY part, feature
        )
    )"""


def build_drift_samples_sql(group_expr: str) -> str:
    """Build the samples SQL for :func:`build_drift_tests_sql`, comparing each log group with all collisions."""
    return f"""{WITH_ENTRIES}
    SELECT {group_expr} AS part, true AS is_current, {_unpivot_features(REQUEST.names, "features.")} FROM entries
    UNION ALL
    SELECT part, false, {_unpivot_features(REQUEST.names)}
    FROM (SELECT *, unnest((SELECT list(DISTINCT {group_expr}) FROM entries)) AS part FROM ({COLLISIONS_WITH_DATES}))"""


POOLED_SAMPLES = f"""{WITH_ENTRIES}
SELECT 0 AS part, true AS is_current, {_unpivot_features(REQUEST.names, "features.")} FROM entries
UNION ALL SELECT 0, false, {_unpivot_features(REQUEST.names)} FROM ({COLLISIONS_WITH_DATES})
UNION ALL SELECT 0, false, unnest({REQUEST.names}), NULL
"""
FEATURE_DRIFT = (
    f"SELECT * EXCLUDE (part) FROM ({build_drift_tests_sql(POOLED_SAMPLES)})"
)

DRIFT_MONITORING_RUN = f"""
SELECT part AS model_name,
    (SELECT count(DISTINCT entry_id) FROM prediction_log log WHERE log.model_name = part) AS n_entries,
    count(drifted)::INT AS tested_count, {count("drifted")}::INT AS drifted_count,
    coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_features,
    round(100e0 * drifted_count / 15, 1) AS drift_percentage, drifted_count / 15 > 0.3 AS overall_drift
FROM ({build_drift_tests_sql(build_drift_samples_sql("model_name"))}) GROUP BY part
"""

RELEASE_SAMPLES = f"""
SELECT police_force AS part,
    collision_year = (SELECT max(collision_year) FROM collisions) AS is_current,
    {_unpivot_features(RELEASE_FEATURES)}
FROM collisions WHERE police_force <> -1
"""
RELEASE_DRIFT_BY_FORCE = f"SELECT * RENAME (part AS police_force) FROM ({build_drift_tests_sql(RELEASE_SAMPLES)})"

METRIC_ENTRIES = union(
    f"""SELECT run_id, experiment, 'metric', {entry_no}, '{name}', NULL, metrics.{name}
    FROM model_runs WHERE NOT isnan(metrics.{name})"""
    for entry_no, name in enumerate(RUN_METRICS.names, start=1)
)
RUN_TRACKING_APPEND = f"""
SELECT run_id, experiment, 'param' AS entry_kind, place::INT AS entry_no, param.name AS entry_name,
    coalesce(left(param.text, 250), 'None') AS text_value, NULL::DOUBLE AS number_value
FROM (SELECT *, unnest(params) AS param, generate_subscripts(params, 1) AS place FROM model_runs)
WHERE param.name IS NOT NULL
UNION ALL {METRIC_ENTRIES}
"""

BEST_RUN = f"""
SELECT experiment, run_id, run_name, {_nan_to_null("metrics.f1_weighted")} AS f1_weighted,
    {_nan_to_null("metrics.accuracy")} AS accuracy, count(*) OVER (PARTITION BY experiment) AS n_runs
FROM model_runs
QUALIFY row_number() OVER (
    PARTITION BY experiment ORDER BY f1_weighted DESC NULLS LAST, started_at DESC, run_id
) = 1
"""

ROUNDED_METRICS = ", ".join(
    rounded(_nan_to_null(f"metrics.{metric}"), 4) + f" AS {name}"
    for name, metric in COMPARISON_COLUMNS.items()
)
MODEL_LEADERBOARD = f"""
SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY f1_weighted DESC, run_name)::INT
    AS model_rank
FROM (
    SELECT experiment, run_name, run_id, {ROUNDED_METRICS}
    FROM model_runs WHERE run_name IS NOT NULL AND NOT isnan(metrics.f1_weighted)
    QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY started_at DESC, run_id) = 1
)
"""
