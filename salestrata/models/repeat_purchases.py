"""Predict each customer's repeat purchase probability."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from salestrata.models.training import MODEL_PARAM_DECIMALS, build_weighted_examples
from salestrata.reports.buyers import filter_attributed_sales
from salestrata.sources.scratch import materialize

# Trailing-window counts are comparable across cutoffs, unlike cumulative counts.
FEATURES = ("recency_days", "days_in_last_horizon", "days_in_last_three_horizons")


def score_customers(
    sales_df: DataFrame, cutoff: date, horizon_days: int = 60
) -> DataFrame:
    """Score customers seen before the cutoff by `probability` of a purchase within the horizon.

    A logistic regression is trained on features as of one horizon earlier, so all training labels
    precede the cutoff. The returned `bought_again` is the actual outcome, never used in training.
    """
    visits_df = materialize(
        filter_attributed_sales(sales_df).select("customer_id", "sales_date").distinct()
    )
    training_df = _build_customer_features(
        visits_df, cutoff - timedelta(days=horizon_days), horizon_days
    )
    return _build_customer_features(visits_df, cutoff, horizon_days).select(
        "customer_id",
        "recency_days",
        "active_days",
        "bought_again",
        _fit_purchase_probability(training_df).alias("probability"),
    )


def _build_customer_features(
    visits_df: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    age_days = datediff(lit(cutoff), "sales_date")
    return (
        visits_df.groupBy("customer_id")
        .agg(
            F.min(when(age_days > 0, age_days)).alias("recency_days"),
            count_if(age_days > 0).cast("int").alias("active_days"),
            count_if(age_days.between(1, horizon_days)).alias("days_in_last_horizon"),
            count_if(age_days.between(1, 3 * horizon_days)).alias(
                "days_in_last_three_horizons"
            ),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(col("active_days") > 0)
    )


def _fit_purchase_probability(training_df: DataFrame) -> Column:
    examples_df, _ = build_weighted_examples(training_df, [*FEATURES, "bought_again"])
    class_counts = dict(examples_df.groupBy("bought_again").sum("weight").collect())
    if len(class_counts) < 2:
        # A classifier needs both classes; fall back to Laplace's rule of succession.
        return lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))

    log_features = [log1p(name) for name in FEATURES]
    labelled_df = examples_df.select(
        array_to_vector(array(*log_features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
        "weight",
    )
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(labelled_df)
    coefficients = model.coefficients.toArray().round(MODEL_PARAM_DECIMALS).tolist()
    score = sum(
        feature * coef for feature, coef in zip(log_features, coefficients, strict=True)
    )
    return 1 / (1 + exp(-score - round(model.intercept, MODEL_PARAM_DECIMALS)))
