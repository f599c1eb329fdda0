"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marginlens.sources.scratch import checkpointed

_FEATURES = ("double(recency_days)", "log1p(n_orders)", "log1p(greatest(monetary, 0))")


def cluster_customers(
    profiles: DataFrame, n_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Add a ``cluster_id`` to customer profiles using k-means on the standardised features."""
    profiles = checkpointed(profiles)
    stats = profiles.selectExpr(
        *(
            f"array(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
            for expr in _FEATURES
        )
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("cluster_id", lit(0))
    scaled = (
        f"({feature} - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in zip(_FEATURES, stats)
        if stddev
    )
    vectors = profiles.withColumn(
        "point", array_to_vector(F.expr(f"array({', '.join(scaled)})"))
    )
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="cluster_id",
        k=n_clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
    )
    return kmeans.fit(vectors).transform(vectors).drop("point")
