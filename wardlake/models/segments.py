"""Patient segmentation by utilization and cost."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import TOTAL, is_emergency
from wardlake.reports.billing import visits_with_billing
from wardlake.session import run_concurrently
from wardlake.sources import Source, materialize, open_tables


def patient_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, attempts: int = 3
) -> DataFrame:
    """Return utilization and cost metrics and the k-means ``segment`` for each patient with at least one visit.

    Metrics are log-transformed and standardized so that high-utilization outliers do not dominate the scale.
    The lowest-cost model out of ``attempts`` runs is used. Segments are numbered from low to high utilization.
    """
    db = open_tables(spark, source)
    metrics = {
        "n_visits": F.count("*"),
        "n_emergencies": F.count_if(is_emergency()),
        "procedure_rows": F.zeroifnull(F.sum("procedures")),
        "billed": F.greatest(F.sum("billed"), F.lit(0)).cast(TOTAL),
    }
    patients = materialize(
        visits_with_billing(db)
        .join(
            db["visit_procedure"]
            .groupBy("visit_id")
            .agg(F.count("*").alias("procedures")),
            "visit_id",
            "left",
        )
        .groupBy("patient_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(db.ids("patient"), "patient_id")
    )
    if patients.isEmpty():
        return patients.withColumn("segment", F.lit(0))

    log_cols = {f"log_{name}": F.log1p(name) for name in metrics}
    features = VectorAssembler(inputCols=list(log_cols), outputCol="logs").transform(
        patients.withColumns(log_cols)
    )
    features = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=50, tol=0.01) for seed in range(attempts)
    ]
    models = run_concurrently(
        spark, lambda estimator: estimator.fit(features), estimators
    )
    model = min(models.values(), key=lambda candidate: candidate.summary.trainingCost)

    centroids = model.clusterCenters()
    clusters_by_utilization = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_utilization), F.col("prediction")) - 1
    return model.transform(features).select(
        *patients.columns, segment.cast("int").alias("segment")
    )
