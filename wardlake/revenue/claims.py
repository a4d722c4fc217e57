"""Overbilling detection that compares payer claims with performed procedures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators import union_all
from wardlake.operators.groups import in_parts
from wardlake.sources import Source, Tables, materialize, open_tables

OVERBILLING_FLAGS = ("upcoded", "extra_item", "higher_quantity", "higher_price")

_LINE_COLUMNS = ["visit_id", "procedure_id", "quantity", "unit_price"]


def _get_valid_lines(db: Tables) -> DataFrame:
    """Return claimed and performed lines, tagged by ``side``, with no nulls and a positive quantity and price."""
    lines_by_side = {"claimed": db["claim_line"], "performed": db["visit_procedure"]}
    lines = union_all(
        df.select(*_LINE_COLUMNS, F.lit(side).alias("side"))
        for side, df in lines_by_side.items()
    )
    return lines.dropna().filter("quantity > 0 AND unit_price > 0")


def _compare_line_items(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and return each side's total quantity and maximum price per visit and procedure."""
    agg_exprs = [
        agg_fn(F.when(F.col("side") == side, F.col(column))).alias(f"{side}_{name}")
        for side in ("claimed", "performed")
        for name, agg_fn, column in (
            ("quantity", F.sum, "quantity"),
            ("price", F.max, "unit_price"),
        )
    ]
    return lines.distinct().groupBy("visit_id", "procedure_id").agg(*agg_exprs)


def _flag_visit_overbilling(lines: DataFrame) -> DataFrame:
    """Compute the ``OVERBILLING_FLAGS`` for each visit with a claim."""
    unperformed_price = F.when(F.isnull("performed_price"), F.col("claimed_price"))
    unclaimed_price = F.when(F.isnull("claimed_price"), F.col("performed_price"))
    conditions = (
        F.max(unperformed_price) > F.min(unclaimed_price),
        F.count(unperformed_price) > F.count(unclaimed_price),
        F.bool_or(F.col("claimed_quantity") > F.col("performed_quantity")),
        F.bool_or(F.col("claimed_price") > F.col("performed_price")),
    )
    flags = [
        condition.alias(flag) for flag, condition in zip(OVERBILLING_FLAGS, conditions)
    ]
    visit_flags = (
        _compare_line_items(lines)
        .groupBy("visit_id")
        .agg(F.count("claimed_price").alias("items"), *flags)
    )
    return visit_flags.filter("items > 0")


def _poisson_deviance_score(flag: str, baseline_rate: float) -> Column:
    """Score how far a provider's flagged visit count exceeds the baseline, in standard deviations; 0 if it does not.

    Uses the square root of the Poisson deviance, which is less sensitive than a z-score to small
    samples, such as one flagged visit out of two.
    """
    observed = F.col(f"{flag}_visits")
    expected = F.col("claimed_visits") * baseline_rate
    deviance = 2 * (observed * F.log(observed / expected) - (observed - expected))
    return F.when(
        observed > expected, F.sqrt(F.greatest(deviance, F.lit(0)))
    ).otherwise(0.0)


def overclaiming_providers(
    spark: SparkSession, source: Source, *, review_from: float = 4.0
) -> DataFrame:
    """Return overbilled visit counts and an anomaly score for each provider with a claim, highest score first.

    A visit is upcoded if a procedure was claimed in place of a cheaper one that was performed. Occasional
    errors are expected, so each flag is scored against its baseline rate across all visits. ``score`` is the
    highest of the four flag scores, and ``habit`` names that flag when the score is at least ``review_from``.
    Lines with a null, zero or negative value are excluded from both sides.
    """
    db = open_tables(spark, source)
    visit_flags = in_parts(_get_valid_lines(db), ["visit_id"], _flag_visit_overbilling)
    visits = visit_flags.join(
        db["clinical_visit"].filter(F.isnotnull("provider_id")), "visit_id"
    )
    flag_counts = [
        F.count_if(flag).alias(f"{flag}_visits") for flag in OVERBILLING_FLAGS
    ]
    providers = materialize(
        visits.groupBy("provider_id").agg(
            F.count("*").alias("claimed_visits"), *flag_counts
        )
    )
    rates = providers.agg(
        *[
            F.sum(f"{flag}_visits") / F.sum("claimed_visits")
            for flag in OVERBILLING_FLAGS
        ]
    ).first()
    scores = F.array(
        *[
            _poisson_deviance_score(flag, rate or 0.0)
            for flag, rate in zip(OVERBILLING_FLAGS, rates)
        ]
    )
    max_score = F.array_max(scores)
    top_flag = F.element_at(
        F.lit(list(OVERBILLING_FLAGS)), F.array_position(scores, max_score).cast("int")
    )
    scored_providers = providers.withColumns(
        {"score": max_score, "habit": F.when(max_score >= review_from, top_flag)}
    )
    return scored_providers.orderBy(F.desc("score"), "provider_id")
