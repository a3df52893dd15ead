"""Binary search and membership tests over lists of literals."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SortedValues:
    """A small ascending list embedded in the query plan for binary search.

    Values are stored as JSON strings, which preserves nested types and sends an array to the JVM
    in one call rather than one per element.
    """

    texts: list[str]
    kind: DataType

    def __len__(self) -> int:
        return len(self.texts)

    def as_array(self, value_slice: slice = slice(None)) -> Column:
        schema = ArrayType(StructType().add("value", self.kind))
        json_array = lit(f"[{','.join(self.texts[value_slice])}]")
        return from_json(json_array, schema, _JSON_OPTIONS)["value"]

    def with_count_up_to(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add a column counting the values less than or equal to `value`, or 0 if it is null.

        Each binary search step computes one bit of the count in a separate projection. Whole-stage
        codegen fuses these into one function; an array loop would be interpreted and much slower.
        """
        df = df.withColumns({"_sought": value, output_col: lit(0)})
        for stride in (2**bit for bit in reversed(range(len(self).bit_length()))):
            pivots = self.as_array(slice(stride - 1, None, 2 * stride))
            in_upper_half = get(pivots, col(output_col)) <= col("_sought")
            df = df.withColumn(
                output_col, col(output_col) * 2 + when(in_upper_half, 1).otherwise(0)
            )
        return df.drop("_sought")


def collect_sorted_values(summary_df: DataFrame) -> list[SortedValues]:
    """Collect each array of a one-row summary as `SortedValues`. Callers must bound their size."""

    def serialize_value(value: Column) -> Column:
        return to_json(struct(value.alias("value")), _JSON_OPTIONS)

    json_df = summary_df.select(
        *[transform(sort_array(name), serialize_value) for name in summary_df.columns]
    )
    return [
        SortedValues(json_values or [], field.dataType.elementType)
        for json_values, field in zip(json_df.first(), summary_df.schema, strict=True)
    ]


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Like `isin`, but None among the values matches null, and the result is never null."""
    # Pass dates as strings, because PySpark's calendar conversion corrupts very old dates.
    non_null_values = [value for value in values if value is not None]
    is_match = column.isin(
        [str(value) if isinstance(value, date) else value for value in non_null_values]
    )
    return (
        column.isNull() | is_match if None in values else column.isNotNull() & is_match
    )
