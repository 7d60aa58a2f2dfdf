"""Customer churn prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.dates import day_of
from marketmill.functions.numbers import total
from marketmill.operators.ordering import with_running_sums
from marketmill.operators.orders import (
    UNIQUE_CUSTOMER_ID,
    PURCHASED_AT,
    filter_dated_orders,
    is_valid,
)
from marketmill.runtime import checkpoint

REGULARIZATION = 1e-3


def score_churn_risk(orders: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Return the churn label and predicted probability for each customer who purchased before `cutoff`.

    Churn means no purchase within `months` of the cutoff. A logistic regression is trained on a snapshot taken
    `months` earlier, whose labels were all known at the cutoff, so no order on or after the cutoff leaks into
    the probabilities.
    """
    purchases = checkpoint(
        filter_dated_orders(orders)
        .where(is_valid())
        .select(UNIQUE_CUSTOMER_ID, day_of(PURCHASED_AT).alias("day"))
    )
    customers = _build_labelled_history(purchases, F.lit(cutoff), months)
    training = _build_labelled_history(
        purchases.where(F.col("day") < cutoff),
        F.add_months(F.lit(cutoff), -months),
        months,
    )
    # Sort so that floating-point sums during training do not depend on the input row order.
    training = checkpoint(training.sortWithinPartitions(UNIQUE_CUSTOMER_ID))

    training_count, churned_count = training.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < churned_count < training_count:
        labelled = _with_features(training).withColumn(
            "label", F.col("churned").cast("double")
        )
        customers = (
            LogisticRegression(regParam=REGULARIZATION)
            .fit(labelled)
            .transform(_with_features(customers))
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed churn rate.
        probability = F.lit((churned_count + 1) / (training_count + 2))
    return customers.select(
        UNIQUE_CUSTOMER_ID,
        "prior_orders",
        "recency_days",
        "churned",
        probability.alias("churn_probability"),
    )


def _build_labelled_history(
    purchases: DataFrame, cutoff: Column, months: int
) -> DataFrame:
    """Aggregate each customer's history before `cutoff`, labelled as churned if no purchase follows within `months`."""
    day = F.col("day")
    before_cutoff = day < cutoff
    return (
        purchases.groupBy(UNIQUE_CUSTOMER_ID)
        .agg(
            *alias_columns(
                prior_orders=F.count_if(before_cutoff),
                recent_orders=F.count_if(
                    before_cutoff & (day >= F.add_months(cutoff, -months))
                ),
                recency_days=F.datediff(cutoff, F.max(F.when(before_cutoff, day))),
                tenure_days=F.datediff(cutoff, F.min(day)),
                churned=~F.bool_or(
                    ~before_cutoff & (day < F.add_months(cutoff, months))
                ),
            )
        )
        .where(F.col("prior_orders") > 0)
    )


def _with_features(history: DataFrame) -> DataFrame:
    features = {
        "_is_repeat": (F.col("prior_orders") > 1).cast("double"),
        "_orders": F.log("prior_orders"),
        "_recent_orders": F.log1p("recent_orders"),
        "_recency": F.sqrt("recency_days"),
        "_tenure": F.sqrt("tenure_days"),
    }
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        history.withColumns(features)
    )


def churn_report(scores: DataFrame) -> DataFrame:
    """Return one row with the observed churn rate, mean predicted probability and exact ROC AUC."""
    churned, positives, negatives = map(F.col, ("churned", "lost", "kept"))
    counts_by_score = scores.groupBy("churn_probability").agg(
        *alias_columns(lost=F.count_if(churned), kept=F.count_if(~churned))
    )
    customer_count = total(positives + negatives)
    concordant_pairs = F.sum(positives * (F.col("kept_so_far") - negatives / 2))
    return with_running_sums(
        counts_by_score, {"kept_so_far": negatives}, ["churn_probability"]
    ).agg(
        *alias_columns(
            customer_count=customer_count,
            churned_share=F.try_divide(F.sum(positives), customer_count),
            mean_probability=F.try_divide(
                F.sum((positives + negatives) * F.col("churn_probability")),
                customer_count,
            ),
            area_under_roc=F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ),
        )
    )
