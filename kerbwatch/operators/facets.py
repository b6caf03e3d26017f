"""Dashboard filters, their available options and the filtered overview aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from kerbwatch.functions.numbers import percent
from kerbwatch.operators.cleaning import LABEL_SUFFIX
from kerbwatch.operators.rates import get_measures

LABEL_FACETS = (
    "collision_severity",
    "urban_or_rural_area",
    "first_road_class",
    "weather_conditions",
)

# Grouping column for each panel of the overview page.
PANELS = {
    "severity": "collision_severity_label",
    "hour": "hour",
    "month": "month",
    "day_of_week": "day_of_week",
    "speed_limit": "speed_limit",
}


@dataclass(frozen=True)
class Selection:
    """User-selected filter values. ``None`` disables a filter, and ranges are inclusive."""

    severities: Sequence[str] | None = None
    areas: Sequence[str] | None = None
    road_classes: Sequence[str] | None = None
    weather: Sequence[str] | None = None
    months: tuple[int, int] = (1, 12)
    hours: tuple[int, int] = (0, 23)
    speed_limits: Sequence[int] | None = None

    def keeps(self) -> Column:
        """Build the filter predicate, rejecting null months and hours but not null speed limits."""
        predicate = col("month").between(*self.months) & col("hour").between(
            *self.hours
        )
        selected_labels = (self.severities, self.areas, self.road_classes, self.weather)
        for facet, labels in zip(LABEL_FACETS, selected_labels, strict=True):
            if labels is not None:
                predicate &= col(facet + LABEL_SUFFIX).isin(list(labels))
        if self.speed_limits is not None:
            predicate &= col("speed_limit").isin(list(self.speed_limits)) | isnull(
                "speed_limit"
            )
        return predicate


def select_collisions(collisions_df: DataFrame, selection: Selection) -> DataFrame:
    """Filter collisions and add the match count (``kept_total``) and percentage (``kept_pct``)."""
    match_count = count_if(selection.keeps())
    match_stats = struct(
        match_count.alias("kept_total"),
        percent(match_count, count("*")).alias("kept_pct"),
    )
    filtered_df = collisions_df.where(selection.keeps()).withColumn(
        "share", collisions_df.agg(match_stats).scalar()
    )
    return filtered_df.select(*collisions_df.columns, "share.*")


def get_facet_options(collisions_df: DataFrame) -> DataFrame:
    """Return distinct values per facet, ranking labels as strings and speed limits numerically."""
    facets = {facet: col(facet + LABEL_SUFFIX) for facet in LABEL_FACETS}
    facets["speed_limit"] = col("speed_limit").cast("string")
    facet_cols = [expr.alias(facet) for facet, expr in facets.items()]
    options_df = (
        collisions_df.unpivot([], facet_cols, "facet", "option_text")
        .dropna()
        .distinct()
    )
    numeric_sort_key = when(
        col("facet") == "speed_limit", col("option_text").try_cast("double")
    )
    window = Window.partitionBy("facet").orderBy(numeric_sort_key, "option_text")
    return options_df.withColumn("sort_order", row_number().over(window))


def build_overview(
    collisions_df: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Aggregate all overview panels in a single scan, returning one row per panel and bucket."""
    grouped = collisions_df.where(selection.keeps()).groupingSets(
        [[], *([column] for column in PANELS.values())], *PANELS.values()
    )
    panel = coalesce(
        *(when(grouping(column) == 0, name) for name, column in PANELS.items()),
        lit("total"),
    )
    bucket = coalesce(
        *(col(column).cast("string") for column in PANELS.values()),
        when(col("panel") == "total", "all"),
    )
    measures = (
        "collision_count",
        "fatal_count",
        "serious_count",
        "total_casualties",
        "fatal_pct",
    )
    panels_df = grouped.agg(panel.alias("panel"), *get_measures(*measures))
    return panels_df.select("panel", bucket.alias("bucket"), *measures).dropna(
        subset="bucket"
    )
