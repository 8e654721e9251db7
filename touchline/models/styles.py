"""Cluster team seasons into playing styles by shots, fouls and corners per game."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.jobs.result import JobResult, count_rows_by, log_job_result
from touchline.operators.match_stats import STYLE_RATES
from touchline.sinks.tables import write_table
from touchline.storage.scratch import cached, materialize

# k-means finds a local optimum, so fit once per seed and keep the model with the lowest training cost.
SEEDS = (1, 2)
# A fit has converged once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    vectors = VectorAssembler(inputCols=STYLE_RATES, outputCol="rates").transform(
        profiles
    )
    scaler = StandardScaler(inputCol="rates", outputCol="features", withMean=True).fit(
        vectors
    )
    with cached(scaler.transform(vectors)) as scaled:
        models = (
            KMeans(
                k=num_clusters, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=100
            ).fit(scaled)
            for seed in SEEDS
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return materialize(
            best_model.transform(scaled).select(
                *profiles.columns, F.col("prediction").alias("style")
            )
        )


def cluster_styles(
    profiles: DataFrame, centroids_path: str, num_clusters: int = 4
) -> JobResult:
    """Assign each `style_profiles` row a ``style`` by k-means on standardised rates; write cluster centroids and sizes."""
    profiles = materialize(profiles)
    all_identical = not any(
        profiles.agg(*(F.max(name) > F.min(name) for name in STYLE_RATES)).first()
    )
    labelled = (
        profiles.withColumn("style", F.lit(0))
        if all_identical
        else _assign_clusters(profiles, num_clusters)
    )
    centroids = labelled.groupBy("style").agg(
        F.count("*").alias("size"), *(F.avg(n).alias(n) for n in STYLE_RATES)
    )
    write_table(centroids, centroids_path)
    return log_job_result(
        "playing styles", labelled, sizes=count_rows_by(labelled, "style")
    )
