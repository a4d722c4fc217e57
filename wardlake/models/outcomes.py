"""Linear models for appointment no-shows, unpaid invoices and visit duration."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import (
    balance,
    calendar_days,
    has_code,
    is_completed,
    is_emergency,
    is_not_void,
    seconds_between,
)
from wardlake.insurance.in_force import with_active_coverage
from wardlake.models.fitting import as_features, fit, publish_predictions
from wardlake.operators import lookup
from wardlake.sources import Source, Tables, materialize, open_tables

TYPICAL_AGE = 55
# Ages above this indicate a placeholder birth date.
OLDEST_AGE = 110
LONGEST_VISIT_MINUTES = 480
# Smoothing: the number of appointments (patient) or rows (department) at which observed history gets 50% weight.
PATIENT_CREDIBILITY = 8
DEPARTMENT_CREDIBILITY = 50


def _visit_features(time_col: str) -> dict[str, Column]:
    age_years = calendar_days("date_of_birth", time_col) / 365.25
    scaled_age = F.when(
        age_years.between(0, OLDEST_AGE), (age_years - TYPICAL_AGE) / 10
    )
    return {
        "age": scaled_age,
        "youth": F.least(scaled_age, F.lit(0)),
        "emergency": is_emergency(),
        "telehealth": has_code("visit_type", "TELEHEALTH"),
    }


def _insurance_features() -> dict[str, Column]:
    return {
        "uninsured": F.isnull("coverage"),
        "self_pay": has_code("coverage.plan_type", "SELF_PAY"),
        "private": has_code("coverage.plan_type", "PRIVATE"),
    }


def _with_birth_date(db: Tables, visits: DataFrame) -> DataFrame:
    birth_dates = db["patient"].select("patient_id", "date_of_birth")
    return lookup(
        visits, birth_dates, "patient_id", "left", keys_like=db["clinical_visit"]
    )


def _build_examples(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    is_training: Column,
    *extra_cols: Column | str,
) -> DataFrame:
    """Materialize features and label, and add ``department_effect``, a centred and smoothed target encoding."""
    columns = [
        *extra_cols,
        "department_id",
        *as_features(features),
        label.cast("double").alias("label"),
    ]
    examples = materialize(df.select(*columns, is_training.alias("training")))
    train_df = examples.filter("training")
    residual_sum = (
        F.col("total") - F.col("rows") * train_df.select(F.avg("label")).scalar()
    )
    totals = train_df.groupBy("department_id").agg(
        F.sum("label").alias("total"), F.count("*").alias("rows")
    )
    effect = residual_sum / (F.col("rows") + DEPARTMENT_CREDIBILITY)
    effects = materialize(
        totals.select("department_id", effect.alias("department_effect"))
    )
    return lookup(examples, effects, "department_id", "left").fillna(
        0.0, "department_effect"
    )


def _fit_and_publish_classifier(
    df: DataFrame,
    features: Mapping[str, Column],
    is_training: Column,
    id_col: str,
    label_col: str,
    output: str | None,
) -> DataFrame:
    """Fit a logistic regression on the training rows, and publish the probability of ``label_col`` for the rest."""
    examples = _build_examples(
        df, features, F.col(label_col), is_training, id_col, label_col
    )
    regression = LogisticRegression(regParam=1e-3, tol=1e-5)
    model = fit(
        regression, examples.filter("training"), [*features, "department_effect"]
    )
    test_df = examples.filter("NOT training")
    if model:
        test_df = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        test_df = test_df.withColumn("probability", F.lit(0.5))

    def compute_metrics(predictions: DataFrame) -> DataFrame:
        labelled = predictions.withColumn("label", F.col(label_col).cast("double"))
        # Rounding makes the evaluator sort a few thousand distinct scores instead of all rows.
        auc = BinaryClassificationEvaluator().evaluate(
            labelled.withColumn("rawPrediction", F.round("probability", 4))
        )
        return labelled.agg(
            F.count("*").alias("n_scored"),
            F.lit(auc).alias("area_under_roc"),
            F.avg("label").alias("actual_share"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.pow(F.col("label") - F.col("probability"), 2)).alias("brier_score"),
            F.var_pop("label").alias("baseline_brier_score"),
        )

    return publish_predictions(
        output, test_df.select(id_col, label_col, "probability"), compute_metrics, model
    )


def _with_attendance_history(appointments: DataFrame) -> DataFrame:
    """Add each patient's ``booked`` and ``missed`` counts from prior days, aggregating by day before the window."""
    prior_days = (
        Window.partitionBy("patient_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        appointments.groupBy("patient_id", "day")
        .agg(F.count("*").alias("booked"), F.count_if("no_show").alias("missed"))
        .withColumns(
            {name: F.sum(name).over(prior_days) for name in ("booked", "missed")}
        )
    )
    return lookup(appointments, history, ["patient_id", "day"], "left")


def no_show_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict the no-show probability of each completed or missed appointment scheduled on or after ``cutoff``.

    Features cover the schedule, visit type, department, age, insurance and attendance on prior days.
    """
    db = open_tables(spark, source)
    appointments = (
        db["clinical_visit"]
        .filter(
            F.isnotnull("scheduled_start")
            & has_code("visit_status", "NO_SHOW", "COMPLETED")
        )
        .withColumns({"no_show": ~is_completed(), "day": F.to_date("scheduled_start")})
    )
    df = with_active_coverage(
        db,
        _with_birth_date(db, _with_attendance_history(appointments)),
        F.col("day"),
        "plan_type",
    )
    smoothed_count = F.col("booked") + PATIENT_CREDIBILITY
    features = {
        **_visit_features("day"),
        **_insurance_features(),
        **{f"weekday_{day}": F.weekday("day") == day for day in range(6)},
        "early_morning": F.hour("scheduled_start") < 9,
        "afternoon": F.hour("scheduled_start") >= 12,
        "booked_before": F.col("booked") / smoothed_count,
        "missed_before": F.col("missed") / smoothed_count,
    }
    return _fit_and_publish_classifier(
        df, features, F.col("day") < cutoff, "visit_id", "no_show", output
    )


def unpaid_invoice_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2025, 1, 1),
    score_from: date = date(2025, 4, 1),
    score_through: date = date(2025, 12, 31),
    grace_days: int = 90,
) -> DataFrame:
    """Predict the probability, at issue time, that an invoice is not paid in full within ``grace_days``.

    Features cover the amount, visit type, department, age and insurance. Scoring starts one grace period
    after ``cutoff`` to avoid label leakage, since only then is the outcome of every training invoice known.
    """
    db = open_tables(spark, source)
    issue_date = F.to_date("issued_at")
    paid_on_time = (balance() <= 0) & (
        F.col("paid_at") <= F.col("issued_at") + F.make_dt_interval(F.lit(grace_days))
    )
    invoices = (
        db["invoice"]
        .filter((issue_date < cutoff) | issue_date.between(score_from, score_through))
        .filter((F.col("total_amount") > 0) & is_not_void())
        .withColumn("unpaid", ~paid_on_time.eqNullSafe(True))
    )
    visits = with_active_coverage(
        db,
        _with_birth_date(db, db["clinical_visit"]),
        F.to_date("visit_start"),
        "plan_type",
    )
    df = lookup(invoices, visits, "visit_id", "left", keys_like=db["invoice"])
    features = {
        **_visit_features("issued_at"),
        **_insurance_features(),
        "amount": F.log("total_amount"),
    }
    return _fit_and_publish_classifier(
        df, features, issue_date < cutoff, "invoice_id", "unpaid", output
    )


def visit_duration_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict the minutes of each completed visit on or after ``cutoff`` from its slot, type, department and age.

    The target is log-transformed, so effects are multiplicative and the prediction is the median duration,
    which minimizes absolute error.
    """
    db = open_tables(spark, source)

    def duration_minutes(start_col: str, end_col: str) -> Column:
        duration = seconds_between(start_col, end_col) / 60
        return F.when((duration > 0) & (duration <= LONGEST_VISIT_MINUTES), duration)

    actual = F.col("actual_minutes")
    scheduled = duration_minutes("scheduled_start", "scheduled_end")
    visits = db["clinical_visit"].withColumn(
        "actual_minutes", duration_minutes("visit_start", "visit_end")
    )
    visits = _with_birth_date(db, visits.filter(actual.isNotNull() & is_completed()))
    features = {
        **_visit_features("visit_start"),
        "slot": F.log(scheduled),
        "no_slot": scheduled.isNull(),
    }
    examples = _build_examples(
        visits,
        features,
        F.log(actual),
        F.to_date("visit_start") < cutoff,
        "visit_id",
        actual,
    )

    train_df = examples.filter("training")
    test_df = examples.filter("NOT training")
    model = fit(
        LinearRegression(regParam=1e-4), train_df, [*features, "department_effect"]
    )
    test_df = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", F.col("slot"))
    )
    predicted = F.least(F.exp("prediction"), F.lit(LONGEST_VISIT_MINUTES)).alias(
        "predicted_minutes"
    )

    def compute_metrics(predictions: DataFrame) -> DataFrame:
        return predictions.withColumn(
            "median", train_df.select(F.percentile_approx(actual, 0.5)).scalar()
        ).agg(
            F.count("*").alias("n_scored"),
            F.avg(F.abs(actual - F.col("predicted_minutes"))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(actual - F.col("median"))).alias(
                "baseline_mean_absolute_error"
            ),
        )

    return publish_predictions(
        output, test_df.select("visit_id", actual, predicted), compute_metrics, model
    )
