"""Fuzzy matching of location names to distinguish spelling variants from real relocations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    levenshtein,
    lower,
    sequence,
    struct,
    trim,
    when,
)


def match_known_locations(
    df: DataFrame, reference_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each distinct `customer_location` with its `row_count` and closest known location.

    `match_kind` is the first that applies of 'missing', 'exact', 'folded' (equal after trimming and
    lowercasing), 'near' (within `max_edits` after normalization) and 'unknown'. Strings within that
    edit distance differ in length by at most `max_edits`, so length is used as the blocking key.
    """
    spellings_df = (
        df.groupBy("customer_location")
        .agg(count("*").alias("row_count"))
        .withColumn("spelling", _normalize_text(col("customer_location")))
    )
    normalized_name = _normalize_text(col("location_name"))
    lengths = sequence(
        length(normalized_name) - max_edits, length(normalized_name) + max_edits
    )
    names_df = reference_df.select(
        "location_name", normalized_name.alias("name"), explode(lengths).alias("length")
    )

    edit_distance = levenshtein("spelling", "name")
    candidate = struct(
        (col("customer_location") != col("location_name")).alias("differs"),
        edit_distance.alias("edits"),
        "location_name",
    )
    is_missing = col("spelling").isNull() | (col("spelling") == "")
    matched_df = (
        spellings_df.join(names_df, length("spelling") == col("length"), "left")
        .groupBy(spellings_df.columns)
        .agg(
            F.min(when(~is_missing & (edit_distance <= max_edits), candidate)).alias(
                "best"
            )
        )
    )
    match_kind = (
        when(is_missing, "missing")
        .when(col("best").isNull(), "unknown")
        .when(~col("best.differs"), "exact")
        .when(col("best.edits") == 0, "folded")
        .otherwise("near")
    )
    return matched_df.select(
        "customer_location",
        "row_count",
        match_kind.alias("match_kind"),
        col("best.location_name").alias("matched_location"),
    )


def _normalize_text(text: Column) -> Column:
    return lower(trim(text))
