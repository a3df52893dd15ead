"""Product dimension, derived from sales because there is no product master data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, to_date, when

from salestrata.layers import silver

TABLE = "dim_product"


def build_product_dimension(bronze: DataFrame) -> DataFrame:
    """Build one row per product in the fact table, with first and last sale dates and two prices.

    `median_price` is the value used for imputation. `latest_price` is the most recent non-imputed
    price; null timestamps have the lowest priority, and the highest transaction ID breaks ties.
    """
    sales_date = to_date("txn_timestamp")
    recency = when(col("price").isNotNull(), struct("txn_timestamp", "transaction_id"))
    medians = silver.compute_median_prices(silver.count_prices(bronze))
    return (
        silver.clean_without_imputation(bronze)
        .filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min(sales_date).alias("first_sale"),
            F.max(sales_date).alias("last_sale"),
            max_by("price", recency).alias("latest_price"),
        )
        .join(medians.withColumnRenamed("median", "median_price"), "product_id", "left")
    )
