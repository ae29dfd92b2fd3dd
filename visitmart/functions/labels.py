"""Category, item and age labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, lower, replace, when

# Maps each age band to its minimum age.
AGE_BANDS = {"18-24": 18, "25-34": 25, "35-44": 35, "45-54": 45, ">=55": 55}

# The matrix column that counts events without an item.
NO_ITEM_COLUMN = "null"


def normalize_label(label: Column | str) -> Column:
    """Lowercase a label and replace hyphens and spaces with underscores, so that spelling variants match."""
    underscore = lit("_")
    return replace(replace(lower(label), lit("-"), underscore), lit(" "), underscore)


def column_label(prefix: Column | str, label: Column | str) -> Column:
    """Return the count column name for a label, such as ``shop_audio_gear``, or null if the label is null."""
    return concat(lit(prefix), lit("_"), normalize_label(label))


def item_column() -> Column:
    """Return the matrix column name for an event, such as ``buy_audio_gear_3``."""
    return coalesce(column_label(col("event_type"), "item_id"), lit(NO_ITEM_COLUMN))


def age_band(age: Column) -> Column:
    """Map an age to its age band, or to null for minors and unknown ages."""
    return coalesce(
        *[when(age >= min_age, band) for band, min_age in reversed(AGE_BANDS.items())]
    )
