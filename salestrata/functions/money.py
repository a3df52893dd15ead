"""Column expressions for prices and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def sale_value() -> Column:
    """Return a transaction's unrounded quantity times price, or null if the price is null."""
    return col("quantity") * col("price")


def exact_price(price: Column) -> Column:
    """Round the price's decimal representation to cents, with ties away from zero.

    Returns a `decimal(18,2)`, or null on overflow.
    """
    return price.try_cast("decimal(18,2)")


def rounded_value(quantity: Column, price: Column) -> Column:
    """Multiply quantity by the decimal price and round to cents, with ties away from zero.

    Uses decimal arithmetic, so 3 x 0.145 gives 0.44 where doubles give 0.43. A 32-bit quantity
    leaves 27 digits of precision for the price. Larger prices fall back to a smaller scale, and
    prices that overflow both scales have no fractional part to round.
    """
    decimal_quantity = quantity.cast("decimal(10,0)")
    amounts = [
        F.round(decimal_quantity * price.try_cast(f"decimal(27,{scale})"), 2).cast(
            "double"
        )
        for scale in (20, 10)
    ]
    return coalesce(*amounts, quantity * price)
