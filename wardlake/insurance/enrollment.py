"""Enrollment metrics that count overlapping and duplicate coverage periods only once."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import month_label, month_range, month_start
from wardlake.sources import Source, Tables, open_tables


def _clip_coverage_periods(
    db: Tables, last_day: Column, first_day: Column | None = None
) -> DataFrame:
    """Clip coverage periods to a date range, returning the bounds as ``first`` and ``last``.

    Only the longest period per patient, plan and start date is kept, which bounds the window partition size.
    """
    clipped_start = (
        F.col("start_date")
        if first_day is None
        else F.greatest("start_date", first_day)
    )
    return (
        db["insurance_coverage"]
        .dropna(subset=["plan_id", "start_date"])
        .withColumns({"first": clipped_start, "last": F.least("end_date", last_day)})
        .filter(F.col("first") <= F.col("last"))
        .groupBy("patient_id", "plan_id", "first")
        .agg(F.max("last").alias("last"))
    )


def _merge_periods(
    periods: DataFrame, keys: list[str], *aggregations: Column
) -> DataFrame:
    """Merge overlapping or adjacent periods for each key into ``spell_start`` to ``spell_end`` intervals."""
    window = Window.partitionBy(keys).orderBy("first", "plan_id")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn("after_gap", F.datediff("first", previous_max_end) > 1)
        .withColumn("spell", F.count_if("after_gap").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first").alias("spell_start"),
            F.max("last").alias("spell_end"),
            *aggregations
        )
        .drop("spell")
    )


def coverage_spells(
    spark: SparkSession, source: Source, *, as_of: date = date(2026, 3, 31)
) -> DataFrame:
    """Return each patient's continuous coverage spells across plans up to ``as_of``, with the gap before each."""
    periods = _clip_coverage_periods(open_tables(spark, source), F.lit(as_of))
    previous_end = F.lag("spell_end").over(
        Window.partitionBy("patient_id").orderBy("spell_start")
    )
    spells = _merge_periods(
        periods, ["patient_id"], F.count_distinct("plan_id").alias("n_plans")
    )
    return spells.withColumn("gap_days", F.datediff("spell_start", previous_end) - 1)


def plan_member_months(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2026, 3, 1)
) -> DataFrame:
    """Count members, member days and full-month members for each plan and month.

    Each spell is split into segments for its first month, its last month and the full months between.
    Identical segments are aggregated before exploding into months, avoiding a row per member and month.
    """
    periods = _clip_coverage_periods(
        open_tables(spark, source),
        F.last_day(F.lit(last_month)),
        month_start(F.lit(first_month)),
    )
    start = F.col("spell_start")
    end = F.col("spell_end")
    start_month = month_start(start)
    end_month = month_start(end)

    def build_segment(
        from_month: Column, to_month: Column, covered_days: Column
    ) -> Column:
        return F.struct(
            from_month.alias("since"),
            to_month.alias("until"),
            covered_days.alias("days"),
        )

    segments = F.array(
        build_segment(
            start_month,
            start_month,
            F.datediff(F.least(end, F.last_day(start)), start) + 1,
        ),
        build_segment(
            F.add_months(start_month, 1), F.add_months(end_month, -1), F.lit(None)
        ),
        F.when(
            end_month > start_month,
            build_segment(end_month, end_month, F.dayofmonth(end)),
        ),
    )
    days_in_month = F.dayofmonth(F.last_day("month"))
    covered_days = F.coalesce("days", days_in_month)
    return (
        _merge_periods(periods, ["patient_id", "plan_id"])
        .select("patient_id", "plan_id", F.inline(segments))
        .filter("since <= until")
        .groupBy("patient_id", "plan_id", "since", "until")
        .agg(F.sum("days").alias("days"))
        .groupBy("plan_id", "since", "until", "days")
        .agg(F.count("*").alias("patients"))
        .withColumn("month", F.explode(month_range("since", "until")))
        .groupBy("plan_id", month_label("month").alias("coverage_month"))
        .agg(
            F.sum("patients").alias("members"),
            F.sum(covered_days * F.col("patients")).alias("member_days"),
            F.sum(
                F.when(covered_days == days_in_month, F.col("patients")).otherwise(0)
            ).alias("full_month_members"),
        )
    )
