"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import ratio_rounded_up
from wardlake.operators import lookup, running
from wardlake.sources import Source, materialize, open_tables

# Number of leading hash bits used to count rows into histogram buckets before sorting.
_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame, strata_cols: list[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample the ceil(n / ``one_in``) rows with the lowest ID hash from each n-row stratum and add ``stratum_size``.

    A histogram of the hashes gives the cutoff bucket at which each stratum reaches its sample size.
    Only the rows up to that bucket, slightly more than the sample itself, are then sorted and ranked.
    """
    id_hash = F.xxhash64(id_col, F.lit(seed))
    df = materialize(df.withColumn("_bucket", F.shiftright(id_hash, 64 - _BUCKET_BITS)))
    stratum_window = Window.partitionBy(strata_cols)
    sample_size = ratio_rounded_up(F.col("stratum_size"), one_in)
    cutoffs_df = (
        df.groupBy(*strata_cols, "_bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("_through", F.sum("count").over(stratum_window.orderBy("_bucket")))
        .filter(F.col("_through") >= sample_size)
        .groupBy(*strata_cols, "stratum_size")
        .agg(F.min("_bucket").alias("_last_bucket"))
    )
    candidates_df = lookup(df, materialize(cutoffs_df), strata_cols).filter(
        "_bucket <= _last_bucket"
    )
    sample_df = running(
        candidates_df, strata_cols, [id_hash, id_col], number="_draw"
    ).filter(F.col("_draw") <= sample_size)
    return sample_df.drop("_bucket", "_last_bucket", "_draw")


def invoice_audit_sample(
    spark: SparkSession, source: Source, *, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` invoices, rounded up, per department and issue year for a billing audit.

    The same invoices and ``seed`` produce the same sample regardless of row order.
    """
    db = open_tables(spark, source)
    visits_df = lookup(
        db["clinical_visit"], db.ids("department"), "department_id", "left_semi"
    )
    joined_df = lookup(
        db["invoice"].filter(F.isnotnull("issued_at")), visits_df, "visit_id"
    )
    invoices_df = joined_df.select(
        "invoice_id",
        "department_id",
        F.year("issued_at").alias("issue_year"),
        "total_amount",
    )
    sample_df = stratified_sample(
        invoices_df, ["department_id", "issue_year"], "invoice_id", one_in, seed
    )
    return sample_df.select(
        "invoice_id", "department_id", "issue_year", "stratum_size", "total_amount"
    )
