"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.runtime import checkpoint

SEED = 42

# In standard deviations. Once all centroids move less than this, very few customers change segment.
CONVERGENCE_TOLERANCE = 2e-3
MAX_ITERATIONS = 100


def assign_rfm_clusters(rfm: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based k-means `segment` to the output of `rfm_measures`. Null monetary values become 0.

    Frequency and monetary value are log-transformed so that a few resellers do not form their own clusters.
    All features are standardised.
    """
    customers = checkpoint(rfm.withColumn("monetary", F.zeroifnull("monetary")))
    features = {
        "_recency": F.col("recency_days").cast("double"),
        "_frequency": F.log("frequency"),
        "_monetary": F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))),
    }
    stats = customers.agg(
        *(
            F.struct(
                *alias_columns(
                    mean=F.avg(col),
                    stddev=F.stddev_pop(col),
                    varies=F.min(col) < F.max(col),
                )
            ).alias(name)
            for name, col in features.items()
        )
    ).first()
    scaled_features = {
        name: (col - stats[name].mean) / stats[name].stddev
        for name, col in features.items()
        if stats[name].varies
    }
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    features_df = assembler.transform(customers.withColumns(scaled_features))
    kmeans = KMeans(
        k=num_segments,
        seed=SEED,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select(*customers.columns, "segment")
    )
