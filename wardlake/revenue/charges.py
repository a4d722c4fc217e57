"""Charge analysis: invoice reconciliation, charge capture gaps, price outliers and procedure bundles."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import CHARGES, charge, is_not_void
from wardlake.operators import exact_quantiles, lookup, union_all
from wardlake.sources import Source, materialize, open_tables


def invoice_line_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices that have no total, no line items, or a total that differs from the sum of their line items."""
    db = open_tables(spark, source)
    lines = (
        db["invoice_line"]
        .groupBy("invoice_id")
        .agg(F.count("*").alias("lines"), F.sum(charge()).alias("charged"))
    )
    line_total = F.zeroifnull("charged")
    difference = F.col("total_amount") - line_total
    finding = (
        F.when(F.isnull("total_amount"), "NO_TOTAL")
        .when(F.isnull("lines"), "NO_LINES")
        .when(difference > 0, "TOTAL_HIGHER")
        .when(difference < 0, "TOTAL_LOWER")
    )
    return (
        db["invoice"]
        .join(lines, "invoice_id", "left")
        .select(
            "invoice_id",
            "total_amount",
            F.zeroifnull("lines").alias("line_count"),
            line_total.cast(CHARGES).alias("line_total"),
            difference.cast(CHARGES).alias("difference"),
            finding.alias("finding"),
        )
        .filter(F.isnotnull("finding"))
    )


def charge_capture_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return visit procedures whose billed quantity differs from the performed quantity.

    Performed rows are deduplicated, and void invoices are excluded. Both sides are unioned and
    aggregated in one shuffle; a full outer join of two aggregates would need more.
    """
    db = open_tables(spark, source)
    is_valid = (
        F.isnotnull("visit_id") & F.isnotnull("procedure_id") & (F.col("quantity") > 0)
    )
    invoices = db["invoice"].filter(is_not_void()).select("invoice_id", "visit_id")
    lines = lookup(db["invoice_line"], invoices, "invoice_id")
    quantity_sources = {
        "performed_quantity": db["visit_procedure"].distinct(),
        "billed_quantity": lines,
    }
    performed, billed = map(F.col, quantity_sources)
    finding = (
        F.when(billed == 0, "UNBILLED")
        .when(performed == 0, "NOT_PERFORMED")
        .when(billed < performed, "UNDERBILLED")
        .otherwise("OVERBILLED")
    )
    unioned_df = union_all(
        df.filter(is_valid).select(
            "visit_id", "procedure_id", F.col("quantity").alias(name)
        )
        for name, df in quantity_sources.items()
    )
    return (
        unioned_df.groupBy("visit_id", "procedure_id")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in quantity_sources])
        .filter(performed != billed)
        .withColumn("finding", finding)
    )


def price_outliers(
    spark: SparkSession, source: Source, *, min_prices: int = 5, factor: int = 2
) -> DataFrame:
    """Return charges priced more than ``factor`` times above or below their procedure's exact lower median."""
    charges = open_tables(spark, source)["visit_procedure"].filter(
        F.isnotnull("procedure_id")
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    medians = exact_quantiles(
        charges, ["procedure_id"], "unit_price", {"median_price": Fraction(1, 2)}
    )
    medians = materialize(
        medians.filter((F.col("n_values") >= min_prices) & (median > 0))
    )
    return (
        lookup(charges, medians, "procedure_id")
        .withColumn(
            "direction",
            F.when(price > median * factor, "HIGH").when(
                price * factor < median, "LOW"
            ),
        )
        .filter(F.isnotnull("direction"))
        .select(
            "visit_id",
            "procedure_id",
            "performed_at",
            "unit_price",
            "median_price",
            "direction",
        )
    )


def procedure_bundles(
    spark: SparkSession,
    source: Source,
    *,
    min_visits: int = 10,
    min_support: float = 0.002
) -> DataFrame:
    """Find frequent itemsets of two or more procedures within a visit, as candidates for bundled pricing.

    An itemset must occur in at least ``min_visits`` visits and at least a ``min_support`` fraction of the
    visits with a procedure in ``procedure_master``. FP-growth avoids enumerating each visit's subsets,
    and basket size is bounded by the size of ``procedure_master``.
    """
    db = open_tables(spark, source)
    valid_df = lookup(
        db["visit_procedure"], db.ids("procedure_master"), "procedure_id", "left_semi"
    )
    baskets = materialize(
        valid_df.groupBy("visit_id")
        .agg(F.collect_set("procedure_id").alias("items"))
        .select("items")
    )
    n_baskets = max(baskets.count(), 1)
    min_count = max(min_visits, ceil(Fraction(str(min_support)) * n_baskets))
    # FPGrowth rounds its minimum count up, so subtract 0.5 to keep it from overshooting min_count.
    frequent_itemsets = (
        FPGrowth(minSupport=min((min_count - 0.5) / n_baskets, 1.0))
        .fit(baskets)
        .freqItemsets
    )
    return frequent_itemsets.filter(
        (F.size("items") > 1) & (F.col("freq") >= min_count)
    ).select(
        F.sort_array("items").alias("procedure_ids"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("n_visits"),
        (F.col("freq") / n_baskets).alias("support"),
    )
