"""The severity scale. Records carry codes 1-3; models use labels 0-2, the code minus one."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from kerbwatch.functions.numbers import translate

FATAL, SERIOUS, SLIGHT = SEVERITY_CODES = (1, 2, 3)
CLASS_NAMES = ("Fatal", "Serious", "Slight")
CLASS_KEYS = ("fatal", "serious", "slight")
PROBABILITY_COLUMNS = ("p_fatal", "p_serious", "p_slight")
N_CLASSES = len(CLASS_NAMES)
FATAL_LABEL = 0


def class_name(label: Column) -> Column:
    """Return the class name for a model label, or null for an unknown label."""
    return translate(label, dict(enumerate(CLASS_NAMES)))


def count_severity(code: int) -> Column:
    """Build an aggregate that counts collisions with the given severity code."""
    return count_if(col("collision_severity") == code)


def is_invalid_severity(code: Column) -> Column:
    """Check whether a severity code is non-null and invalid. Never returns null."""
    return code.isNotNull() & ~code.isin(*SEVERITY_CODES)


def predicted_counts() -> list[Column]:
    """Build the ``predicted_fatal``, ``predicted_serious`` and ``predicted_slight`` count aggregates."""
    return [
        count_if(col("prediction") == label).alias(f"predicted_{key}")
        for label, key in enumerate(CLASS_KEYS)
    ]
