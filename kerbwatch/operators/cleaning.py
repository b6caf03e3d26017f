"""Clean raw records: missing-value codes, dates, labels and out-of-range values.

Each step transforms the relevant columns if present and leaves the others unchanged.
"""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, month, weekofyear, when
from pyspark.sql.types import DoubleType, FloatType, NumericType

from kerbwatch.functions.dates import combine_date_and_time, parse_hour, parse_date
from kerbwatch.functions.numbers import clip, finite_or_null, translate
from kerbwatch.operators.joins import left_join_skewed
from kerbwatch.settings import DATE_FORMAT, MISSING_CODE

UNKNOWN = "Unknown"
LABEL_SUFFIX = "_label"

# Categorical columns to decode, ordered by table: collisions, vehicles, casualties.
CODED_COLUMNS = (
    "collision_severity",
    "day_of_week",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "road_type",
    "first_road_class",
    "urban_or_rural_area",
    "junction_control",
    "pedestrian_crossing",
    "did_police_officer_attend_scene_of_accident",
    "trunk_road_flag",
    "special_conditions_at_site",
    "vehicle_type",
    "vehicle_manoeuvre",
    "propulsion_code",
    "sex_of_driver",
    "casualty_class",
    "casualty_type",
    "casualty_severity",
    "sex_of_casualty",
)

# Inclusive (min, max) bounds used to clip outliers.
PLAUSIBLE_RANGES = {
    "age_of_casualty": (0, 110),
    "age_of_driver": (16, 100),
    "age_of_vehicle": (0, 80),
    "engine_capacity_cc": (0, 10000),
}

# Lookup tables with up to this many rows are inlined as literals; larger ones are joined.
INLINE_CODES = 2000


def quote_identifier(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN and infinities."""
    return [f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)]


def nullify_missing_codes(
    df: DataFrame, code: int | None = MISSING_CODE, exclude: Collection[str] = ()
) -> DataFrame:
    """Replace NaN and the optional missing-value ``code`` with null in numeric columns."""
    missing_values = defaultdict(list)
    for name in get_float_columns(df):
        missing_values[name].append("double('NaN')")
    if code is not None:
        for name in set(get_numeric_columns(df)).difference(exclude):
            missing_values[name].append(f"{code:d}")

    def build_select_expr(name: str) -> str:
        column = quote_identifier(name)
        is_valid = " AND ".join(
            f"{column} <> {value}" for value in missing_values[name]
        )
        return f"if({is_valid}, {column}, NULL) AS {column}" if is_valid else column

    return df.selectExpr(*map(build_select_expr, df.columns))


def nullify_infinities(df: DataFrame) -> DataFrame:
    """Replace infinite values with null."""
    return df.withColumns(
        {
            name: finite_or_null(col(quote_identifier(name)))
            for name in get_float_columns(df)
        }
    )


def clip_implausible(df: DataFrame) -> DataFrame:
    """Clip ages and engine capacities to ``PLAUSIBLE_RANGES``."""
    ranges = {
        name: bounds for name, bounds in PLAUSIBLE_RANGES.items() if name in df.columns
    }
    return df.withColumns(
        {name: clip(col(name), *bounds) for name, bounds in ranges.items()}
    )


def parse_dates(df: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Parse ``date`` and, if ``time`` exists, add ``datetime``, ``hour``, ``month`` and ISO ``week``.

    The derived columns are null unless both the date and the time are valid.
    """
    if "date" not in df.columns:
        return df
    if dict(df.dtypes)["date"] == "string":
        df = df.withColumn("date", parse_date(col("date"), date_format))
    if "time" not in df.columns:
        return df
    date, time = col("date"), col("time")
    with_hour_df = df.withColumn("hour", when(date.isNotNull(), parse_hour(time)))
    derived_cols = {
        "datetime": combine_date_and_time(date, time),
        "month": month(date),
        "week": weekofyear(date),
    }
    return with_hour_df.withColumns(
        {name: when(isnotnull("hour"), expr) for name, expr in derived_cols.items()}
    )


class CodeList:
    """Maps codes to labels using a lookup table of ``field_name``, ``code`` and ``label``.

    Without a lookup table, the label is the code cast to a string.
    """

    def __init__(self, code_labels: DataFrame | None):
        self._table = self._inline = None
        if code_labels is not None:
            self._table = code_labels.select("field_name", "code", "label").dropna()
            head = self._table.take(INLINE_CODES + 1)
            self._inline = head if len(head) <= INLINE_CODES else None

    def add_labels(
        self, df: DataFrame, columns: Collection[str] = CODED_COLUMNS
    ) -> DataFrame:
        """Add ``X_label`` for each coded column ``X``; null and unmapped codes become 'Unknown'."""
        label_cols = {}
        for name in [name for name in columns if name in df.columns]:
            output_name = name + LABEL_SUFFIX
            if self._table is None:
                label = col(name).cast("string")
            elif self._inline is None:
                lookup = self._table.where(col("field_name") == name).drop("field_name")
                df = left_join_skewed(
                    df, lookup.toDF(name, output_name), [name]
                ).select(*df.columns, output_name)
                label = col(output_name)
            else:
                lookup = {
                    code: text for field, code, text in self._inline if field == name
                }
                label = translate(col(name), lookup) if lookup else lit(None)
            label_cols[output_name] = coalesce(label, lit(UNKNOWN))
        return df.withColumns(label_cols)


def clean(
    df: DataFrame, missing_code: int = MISSING_CODE, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Nullify missing codes, parse dates and clip outliers in a raw table without dropping rows."""
    nullified_df = nullify_missing_codes(df, missing_code, exclude=["update_id"])
    return clip_implausible(parse_dates(nullified_df, date_format))
