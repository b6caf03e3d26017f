"""Collision counts and severity rates by time, road, condition and road user.

Collisions of unknown severity are included in every denominator. Window functions here run only
over fixed-size aggregates, such as the 24 hourly rows, never over individual collisions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc,
    inline_outer,
    isnotnull,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from kerbwatch.functions.dates import DAY_NAMES
from kerbwatch.functions.numbers import percent, ratio, total, translate
from kerbwatch.functions.severity import FATAL, SERIOUS, count_severity
from kerbwatch.operators import features
from kerbwatch.operators.cleaning import LABEL_SUFFIX
from kerbwatch.operators.joins import shuffled
from kerbwatch.sources.readers import Records
from kerbwatch.sources.schemas import KEY

CONDITION_FIELDS = ("light_conditions", "weather_conditions", "road_surface_conditions")
RISK_FLAGS = (*features.DANGER_FLAGS, "is_night", "is_weekend", "is_at_junction")

MEASURES = {
    "collision_count": lambda: F.count("*"),
    "fatal_count": lambda: count_severity(FATAL),
    "serious_count": lambda: count_severity(SERIOUS),
    "total_casualties": lambda: total("number_of_casualties"),
    "fatal_pct": lambda: percent(count_severity(FATAL), F.count("*")),
    "serious_pct": lambda: percent(count_severity(SERIOUS), F.count("*")),
}


def get_measures(*names: str) -> list[Column]:
    """Return the aliased aggregate expressions for the given ``MEASURES`` names."""
    return [MEASURES[name]().alias(name) for name in names]


def aggregate_by(collisions: DataFrame, key: str, *measure_names: str) -> DataFrame:
    """Compute the given measures for each non-null value of ``key``."""
    # A filter on the key would be pushed below the aggregation and evaluate a derived key twice.
    aggregated = collisions.groupBy(key).agg(
        *get_measures(*measure_names), F.count(key).alias("known")
    )
    return aggregated.where(col("known") > 0).drop("known")


def _fatal_count_where(condition: Column) -> Column:
    return count_if(condition & (col("collision_severity") == FATAL))


def _fatal_pct_where(condition: Column) -> Column:
    return percent(_fatal_count_where(condition), count_if(condition))


def _aggregate_to_rows(
    df: DataFrame, row_exprs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per mapping in a single aggregation, even if the input is empty."""
    structs = [
        struct(*(expr.alias(name) for name, expr in row.items())) for row in row_exprs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline_outer("rows"))


def headline_kpis(collisions: DataFrame) -> DataFrame:
    """Return one row of totals, or none for empty input. Anything not fatal or serious counts as slight."""
    slight_count = F.count("*") - count_severity(FATAL) - count_severity(SERIOUS)
    return collisions.agg(
        F.count("*").alias("total_collisions"),
        *get_measures("fatal_count", "serious_count"),
        slight_count.alias("slight_count"),
        *get_measures("total_casualties", "fatal_pct", "serious_pct"),
    ).where(col("total_collisions") > 0)


def severity_distribution(collisions: DataFrame) -> DataFrame:
    """Return the count and percentage of collisions for each severity label."""
    label = col("collision_severity_label").alias("severity_label")
    count = col("collision_count")
    counts = collisions.groupBy(label).agg(*get_measures("collision_count"))
    shares = counts.withColumn(
        "share_pct", percent(count, F.sum(count).over(Window.partitionBy()))
    )
    return shares.orderBy(count.desc(), "severity_label")


def hourly_fatal_rate(collisions: DataFrame) -> DataFrame:
    """Return hourly counts and fatal rates, flagging the highest of each; ties go to the earliest hour."""

    def is_top_ranked(measure: str) -> Column:
        return row_number().over(Window.orderBy(desc(measure), "hour")) == 1

    hourly = aggregate_by(
        collisions, "hour", "collision_count", "fatal_count", "fatal_pct"
    )
    flags = {
        "is_peak": is_top_ranked("collision_count"),
        "is_deadliest": is_top_ranked("fatal_pct"),
    }
    return hourly.withColumns(flags).orderBy("hour")


def weekday_collisions(collisions: DataFrame) -> DataFrame:
    """Count collisions by reported day of the week."""
    day_name = translate(col("day_of_week"), DAY_NAMES).alias("day_name")
    counts = aggregate_by(collisions, "day_of_week", "collision_count")
    return counts.select("day_of_week", day_name, "collision_count")


def monthly_trend(collisions: DataFrame) -> DataFrame:
    """Count total and fatal collisions by month of the year."""
    return aggregate_by(collisions, "month", "collision_count", "fatal_count")


def severity_rates_by(collisions: DataFrame, key: str) -> DataFrame:
    """Return the collision count and the fatal and serious rates for each value of ``key``."""
    return aggregate_by(collisions, key, "collision_count", "fatal_pct", "serious_pct")


def condition_fatal_rates(
    collisions: DataFrame, fields: Sequence[str] = CONDITION_FIELDS
) -> DataFrame:
    """Return the fatal rate for each label of each coded field."""
    labels = [col(field + LABEL_SUFFIX).alias(field) for field in fields]
    unpivoted = collisions.unpivot(
        "collision_severity", labels, "field_name", "condition_label"
    )
    return unpivoted.groupBy("field_name", "condition_label").agg(
        *get_measures("collision_count", "fatal_count", "fatal_pct")
    )


def flag_fatal_rates(
    collisions: DataFrame, flags: Sequence[str] = RISK_FLAGS
) -> DataFrame:
    """Return the fatal rate with each flag set and unset, numbered in ascending order of rate."""
    rates = _aggregate_to_rows(
        collisions,
        [
            {
                "flag_name": lit(name),
                "flag_value": lit(value),
                "collision_count": count_if(col(name) == value),
                "fatal_pct": _fatal_pct_where(col(name) == value),
            }
            for name in flags
            for value in (0, 1)
        ],
    )
    window = Window.orderBy(asc_nulls_last("fatal_pct"), "flag_name", "flag_value")
    return rates.withColumn("sort_order", row_number().over(window))


def headline_contrasts() -> dict[str, tuple[Column, Column]]:
    """Return the pair of filter conditions compared in each headline finding."""
    is_night = col("is_night")
    area = col("urban_or_rural_area")
    speed_limit = col("speed_limit")
    return {
        "night_vs_day": (is_night == 1, (is_night == 0) & isnotnull("hour")),
        "rural_vs_urban": (area == features.RURAL_AREA, area == features.URBAN_AREA),
        "60_vs_20_mph": (speed_limit == 60, speed_limit == 20),
    }


def fatal_rate_ratios(
    collisions: DataFrame, contrasts: Mapping[str, tuple[Column, Column]] | None = None
) -> DataFrame:
    """Return the ratio of group A's fatal rate to group B's for each named pair of conditions."""
    return _aggregate_to_rows(
        collisions,
        [
            {
                "finding": lit(name),
                "collisions_a": count_if(a),
                "collisions_b": count_if(b),
                "fatal_pct_a": _fatal_pct_where(a),
                "fatal_pct_b": _fatal_pct_where(b),
            }
            for name, (a, b) in (contrasts or headline_contrasts()).items()
        ],
    ).withColumn("rate_ratio", ratio(col("fatal_pct_a"), col("fatal_pct_b")))


def road_user_fatal_rates(cleaned: Records) -> DataFrame:
    """Compare the fatal rate of collisions involving each road user type with the overall rate."""
    vehicle_type = col("vehicle_type")
    age = col("age_of_casualty")
    vehicle_flags = cleaned.vehicles.select(
        KEY,
        vehicle_type.isin(*features.HEAVY_GOODS).alias("hgv"),
        vehicle_type.isin(*features.TWO_WHEELERS).alias("motorcycle"),
        (vehicle_type == features.PEDAL_CYCLE).alias("pedal_cycle"),
        (col("escooter_flag") == 1).alias("escooter"),
    )
    casualty_flags = cleaned.casualties.select(
        KEY,
        (col("casualty_class") == features.PEDESTRIAN).alias("pedestrian"),
        (age < features.CHILD_UNDER).alias("child"),
        (age >= features.ELDERLY_FROM).alias("elderly"),
    )
    all_flags = vehicle_flags.unionByName(casualty_flags, allowMissingColumns=True)
    user_types = all_flags.columns[1:]
    collision_flags = (
        all_flags.where(" OR ".join(user_types))
        .groupBy(KEY)
        .agg(*(F.max(user_type).alias(user_type) for user_type in user_types))
    )
    overall_fatal_pct = MEASURES["fatal_pct"]()
    return _aggregate_to_rows(
        cleaned.collisions.join(shuffled(collision_flags), KEY, "left"),
        [
            {
                "road_user": lit(user_type),
                "collision_count": count_if(user_type),
                "fatal_count": _fatal_count_where(col(user_type)),
                "fatal_pct": _fatal_pct_where(col(user_type)),
                "ratio_to_overall": ratio(
                    _fatal_pct_where(col(user_type)), overall_fatal_pct
                ),
                "avg_casualties": avg(
                    when(col(user_type), col("number_of_casualties"))
                ),
            }
            for user_type in user_types
        ],
    )


def condition_combination_risk(collisions: DataFrame) -> DataFrame:
    """Rank danger flag combinations by fatal rate, each with its top police force by collision count."""
    count_columns = ("collision_count", "fatal_count")
    by_force = collisions.groupBy(*features.DANGER_FLAGS, "police_force").agg(
        *get_measures(*count_columns)
    )
    sort_key = struct((-col("collision_count")).alias("lack"), "police_force")
    top_force = F.min(when(isnotnull("police_force"), sort_key))
    combinations = by_force.groupBy(*features.DANGER_FLAGS).agg(
        *(F.sum(name).alias(name) for name in count_columns), top_force.alias("leader")
    )
    fatal_pct = percent(col("fatal_count"), col("collision_count"))
    return combinations.select(
        *features.DANGER_FLAGS,
        *count_columns,
        fatal_pct.alias("fatal_pct"),
        rank().over(Window.orderBy(fatal_pct.desc())).alias("risk_rank"),
        col("leader.police_force").alias("top_force"),
        (-col("leader.lack")).alias("top_force_collisions"),
    )
