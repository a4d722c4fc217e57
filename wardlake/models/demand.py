"""Forecast daily visits.

A single Poisson regression on clinic-wide daily counts estimates the trend and the yearly and weekly
seasonality, which small departments have too little data to estimate. Each department is then allocated
its recent share of that forecast, adjusted per weekday to the extent that its own data supports it.
"""

from datetime import date
from math import tau

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.models.fitting import as_features, fit, publish_predictions
from wardlake.sources import Source, materialize, open_tables

# Half-lives in days of the sample weights for the clinic-wide forecast and for department shares.
CURVE_HALF_LIFE = 730
SHARE_HALF_LIFE = 180
# Number of expected visits on a weekday at which a department's own weekday pattern gets 50% weight.
WEEKDAY_CREDIBILITY = 200
DAYS_PER_YEAR = 365.25
# Ridge penalty. Keeps trend and seasonal coefficients near zero on short histories, where those features barely vary.
SHRINKAGE = 0.03
# Scale up the weekday indicators so that the penalty has a negligible effect on them.
WEEKDAY_SCALE = 20


def _decay_weight(half_life: int) -> Column:
    return F.pow(2, F.col("offset") / half_life)


def _forecast_clinic_visits(history: DataFrame, horizon: int) -> DataFrame:
    """Return the ``expected`` clinic-wide visits for each day, keyed by its ``offset`` from the cutoff.

    Days without visits are zero-filled only in weeks with at least one visit. Empty weeks are treated as
    missing data, so one mistyped date cannot prepend years of zeros to the real history.
    """
    offset = F.col("offset")
    years = F.col("offset") / DAYS_PER_YEAR
    features = {
        f"weekday_{day}": F.when(F.pmod(offset, 7) == day, WEEKDAY_SCALE)
        for day in range(6)
    }
    features |= {
        "trend": years,
        "season_sin": F.sin(tau * years),
        "season_cos": F.cos(tau * years),
    }
    weeks = history.select((offset - F.pmod(offset, 7)).alias("offset")).distinct()
    observed_days = weeks.select(
        F.explode(F.sequence(offset, offset + 6)).alias("offset")
    )
    days = observed_days.union(history.sparkSession.range(horizon))
    totals = days.join(
        history.groupBy("offset").agg(F.sum("visits").alias("visits")), "offset", "left"
    )
    columns = as_features(
        {**features, "label": F.col("visits"), "weight": _decay_weight(CURVE_HALF_LIFE)}
    )
    totals = materialize(totals.select("offset", *columns).coalesce(1))
    poisson = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=SHRINKAGE, tol=1e-4
    )
    model = fit(poisson, totals.filter("offset < 0"), features)
    forecast = (
        model.transform(totals)
        if model
        else totals.withColumn("prediction", F.lit(0.0))
    )
    return forecast.select(
        "offset",
        F.pmod("offset", 7).alias("weekday"),
        F.col("prediction").alias("expected"),
    )


def _compute_department_shares(
    departments: DataFrame, history: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Compute each department's ``share`` of the clinic-wide forecast for each ``weekday``."""
    weight = _decay_weight(SHARE_HALF_LIFE)
    window = Window.partitionBy("department_id")
    exposure = (
        forecast.filter("offset < 0")
        .groupBy("weekday")
        .agg(F.sum(weight * F.col("expected")).alias("exposure"))
    )
    by_weekday = history.groupBy("department_id", F.pmod("offset", 7).alias("weekday"))
    base_share = F.try_divide(
        F.sum("seen").over(window), F.sum("exposure").over(window)
    )
    lift = (F.zeroifnull("seen") + WEEKDAY_CREDIBILITY) / (
        base_share * F.zeroifnull("exposure") + WEEKDAY_CREDIBILITY
    )
    return (
        departments.withColumn("weekday", F.explode(F.lit(list(range(7)))))
        .join(exposure, "weekday", "left")
        .join(
            by_weekday.agg(F.sum(weight * F.col("visits")).alias("seen")),
            ["department_id", "weekday"],
            "left",
        )
        .select(
            "department_id", "weekday", F.zeroifnull(base_share * lift).alias("share")
        )
    )


def visit_demand_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2026, 3, 1),
    horizon: int = 28,
) -> DataFrame:
    """Return each department's predicted and actual visits for ``horizon`` days starting at ``cutoff``.

    Only visits before ``cutoff`` affect the prediction. The seasonal naive baseline repeats the last week before it.
    """
    db = open_tables(spark, source)
    daily = materialize(
        db["clinical_visit"]
        .groupBy(
            "department_id",
            F.datediff(F.to_date("visit_start"), F.lit(cutoff)).alias("offset"),
        )
        .agg(F.count("*").alias("visits"))
        .join(db.ids("department"), "department_id", "left_semi")
    )
    history = daily.filter("offset < 0")
    clinic_forecast = materialize(_forecast_clinic_visits(history, horizon))
    forecast = (
        _compute_department_shares(db.ids("department"), history, clinic_forecast)
        .join(clinic_forecast.filter("offset >= 0"), "weekday")
        .join(daily, ["department_id", "offset"], "left")
        .select(
            "department_id",
            F.date_add(F.lit(cutoff), F.col("offset").cast("int")).alias(
                "forecast_day"
            ),
            F.zeroifnull("visits").alias("actual_visits"),
            (F.col("share") * F.col("expected")).alias("predicted_visits"),
        )
    )

    def compute_metrics(predictions: DataFrame) -> DataFrame:
        def rmse(predicted: Column) -> Column:
            return F.sqrt(F.avg(F.pow(F.col("actual_visits") - predicted, 2)))

        baseline_offset = F.pmod(F.datediff("forecast_day", F.lit(cutoff)), 7) - 7
        joined = predictions.withColumn("offset", baseline_offset).join(
            daily, ["department_id", "offset"], "left"
        )
        return joined.agg(
            F.count("*").alias("n_scored"),
            rmse(F.col("predicted_visits")).alias("root_mean_squared_error"),
            rmse(F.zeroifnull("visits")).alias("baseline_root_mean_squared_error"),
        )

    return publish_predictions(output, forecast, compute_metrics)
