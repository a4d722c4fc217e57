"""Tests for model accuracy on holdout data, data leakage and handling of dirty input."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    RAW_TABLE_NAMES,
    assert_same_rows,
    query_expected_rows,
    query,
    collect_rows,
    collect_tuples,
    write_tables,
)
from wardlake import models
from wardlake.schema import NESTED
from wardlake.sources import Store, open_tables

# Maps each job to the reference query for its model-independent columns.
FACT_TABLES = {
    "no_show_model": "scored_appointments",
    "unpaid_invoice_model": "scored_invoices",
    "visit_duration_model": "scored_durations",
    "diagnosis_from_complaint": "scored_complaints",
    "visit_demand_forecast": "forecast_days",
    "patient_segments": "patient_measures",
}


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_dataframes(spark, data_dir: str) -> dict:
    db = open_tables(spark, data_dir)
    return {name: db[name] for name in (*RAW_TABLE_NAMES, *NESTED)}


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    num_positives = labels.sum()
    return (probabilities.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize("name", FACT_TABLES)
def test_every_eligible_row_has_finite_prediction(distributed, hostile_dir, name):
    result_df = getattr(models, name)(distributed, hostile_dir)
    assert_same_rows(
        result_df.select(result_df.columns[:-1]),
        query_expected_rows(hostile_dir, FACT_TABLES[name]),
    )
    predictions = to_pandas(result_df).iloc[:, -1].astype(float)
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )


@pytest.mark.parametrize(
    ("name", "outcome", "least_area", "calibration"),
    [
        ("no_show_model", "no_show", 0.69, 0.04),
        ("unpaid_invoice_model", "unpaid", 0.66, 0.05),
    ],
)
def test_classifier_auc_and_calibration(
    spark, large_dir, tmp_path, name, outcome, least_area, calibration
):
    scored = to_pandas(getattr(models, name)(spark, large_dir, str(tmp_path)))
    auc = area_under_roc(scored[outcome], scored.probability)
    assert auc >= least_area
    assert abs(scored.probability.mean() - scored[outcome].mean()) <= calibration
    store = Store(spark, str(tmp_path))
    assert store["quality"].first().area_under_roc == pytest.approx(auc, abs=0.005)
    assert PipelineModel.load(store.progress["model"]).stages


def test_duration_model_outperforms_median_baseline(spark, sample_dir, tmp_path):
    scored = to_pandas(models.visit_duration_model(spark, sample_dir, str(tmp_path)))
    training = pd.DataFrame(query_expected_rows(sample_dir, "timed_visits")).query(
        "training"
    )
    mae = (scored.actual_minutes - scored.predicted_minutes).abs().mean()
    assert (
        mae
        <= 0.6 * (scored.actual_minutes - training.actual_minutes.median()).abs().mean()
    )
    assert Store(spark, str(tmp_path))[
        "quality"
    ].first().mean_absolute_error == pytest.approx(mae)


def test_diagnosis_model_is_accurate_and_ignores_case_and_whitespace(spark, sample_dir):
    scored = models.diagnosis_from_complaint(spark, sample_dir)
    scored = to_pandas(
        scored.join(open_tables(spark, sample_dir)["clinical_visit"], "visit_id")
    )
    labelled = scored.dropna(subset="actual_diagnosis_id")
    assert (
        labelled.actual_diagnosis_id == labelled.predicted_diagnosis_id
    ).mean() >= 0.35
    normalized_complaints = scored.chief_complaint.map(
        lambda text: " ".join(text.lower().split())
    )
    assert (
        scored.groupby(normalized_complaints).predicted_diagnosis_id.nunique().max()
        == 1
    )


def test_diagnosis_model_uses_rare_term_in_large_vocabulary(spark, tmp_path):
    # Synthetic complaints: 60,000 terms that occur at least twice, plus one that occurs only once.
    corpus = [
        " ".join(f"w{100 * doc_index + position}" for position in range(100))
        for doc_index in range(300)
    ]
    training = [
        *((text, diagnosis) for text in corpus for diagnosis in (1, 2)),
        ("rarity", 2),
        *[("w1", 1)] * 2,
    ]
    visits = [
        {"chief_complaint": text, "visit_start": datetime(2025, 1, 1)}
        for text, _ in training
    ]
    visits += [
        {"chief_complaint": text, "visit_start": datetime(2025, 8, 1)}
        for text in ("Rarity", "unseen")
    ]
    tables = {
        "diagnosis": [{"diagnosis_id": 1}, {"diagnosis_id": 2}],
        "clinical_visit": [{"visit_id": n, **visit} for n, visit in enumerate(visits)],
        "visit_diagnosis": [
            {"visit_id": n, "diagnosis_id": label, "diagnosis_role": "PRIMARY"}
            for n, (_, label) in enumerate(training)
        ],
    }
    predictions_df = models.diagnosis_from_complaint(
        spark, write_tables(tmp_path, tables)
    ).orderBy("visit_id")
    assert collect_tuples(predictions_df, "predicted_diagnosis_id") == [(2,), (1,)]


@pytest.mark.parametrize(
    ("name", "table", "later", "unknown_then"),
    [
        (
            "unpaid_invoice_model",
            "invoice",
            "issued_at >= TIMESTAMP_NTZ '2025-04-01' AND upper(invoice_status) IN ('OPEN', 'PAID', 'PARTIALLY_PAID')",
            dict.fromkeys(
                [
                    "invoice_status",
                    "paid_amount",
                    "paid_at",
                    "payment_method",
                    "payer_type",
                ],
                "NULL",
            ),
        ),
        (
            "visit_duration_model",
            "clinical_visit",
            "date(visit_start) >= '2025-07-01' AND timestampdiff(MINUTE, visit_start, visit_end) BETWEEN 1 AND 400",
            {"visit_end": "visit_end + INTERVAL 30 MINUTES", "notes": "'changed'"},
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, data_root, name, table, later, unknown_then
):
    source = str(data_root / "sf0.001")
    tables = load_dataframes(spark, source)
    overrides = {
        column: F.expr(f"if({later}, {value}, {column})")
        for column, value in unknown_then.items()
    }
    tables[table] = tables[table].withColumns(overrides)
    before, after = [
        to_pandas(getattr(models, name)(spark, db).orderBy(1))
        for db in (source, tables)
    ]
    assert (before.iloc[:, 1] != after.iloc[:, 1]).any()
    np.testing.assert_allclose(before.iloc[:, 2], after.iloc[:, 2], atol=1e-6)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, size):
    patients = to_pandas(models.patient_segments(spark, str(data_root / size)))
    features = np.log1p(
        patients[["n_visits", "n_emergencies", "procedure_rows", "billed"]].astype(
            float
        )
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(patients.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        squared_distances[patients.index, patients.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == patients.segment).mean() >= 0.9


def test_forecast_outperforms_seasonal_naive_and_yearly_mean_baselines(
    spark, large_dir
):
    forecast = to_pandas(models.visit_demand_forecast(spark, large_dir))
    visits = query(
        large_dir, "SELECT department_id, visit_start::DATE AS day FROM clinical_visit"
    )
    counts = Counter((row["department_id"], row["day"]) for row in visits)
    cutoff = date(2026, 3, 1)

    def rmse(predicted) -> float:
        return np.sqrt(((forecast.actual_visits - predicted) ** 2).mean())

    keys = list(zip(forecast.department_id, forecast.forecast_day))
    seasonal_naive = [
        counts[dept_id, cutoff + timedelta((day - cutoff).days % 7 - 7)]
        for dept_id, day in keys
    ]
    yearly_mean = [
        np.mean([counts[dept_id, cutoff - timedelta(n)] for n in range(1, 365)])
        for dept_id, _ in keys
    ]
    assert rmse(forecast.predicted_visits) <= 0.95 * min(
        rmse(seasonal_naive), rmse(yearly_mean)
    )
    depts_with_history = {dept_id for dept_id, day in counts if day and day < cutoff}
    assert (
        forecast[~forecast.department_id.isin(depts_with_history)].predicted_visits == 0
    ).all()


def test_forecast_ignores_visits_in_forecast_horizon(spark, sample_dir):
    tables = load_dataframes(spark, sample_dir)
    tables["clinical_visit"] = tables["clinical_visit"].where(
        "visit_start < TIMESTAMP_NTZ '2026-03-01'"
    )
    actual_df, expected_df = [
        models.visit_demand_forecast(spark, source) for source in (tables, sample_dir)
    ]
    assert_same_rows(actual_df.drop("actual_visits"), expected_df.drop("actual_visits"))


def test_forecast_is_robust_to_outlier_date_and_history_length(spark, large_dir):
    tables = load_dataframes(spark, large_dir)
    visits = tables["clinical_visit"]

    def forecast_total(history_df) -> float:
        forecast_df = models.visit_demand_forecast(
            spark, tables | {"clinical_visit": history_df}
        )
        return to_pandas(forecast_df).predicted_visits.sum()

    def get_recent_visits(weeks: int):
        return visits.where(
            F.to_date("visit_start") >= date(2026, 3, 1) - timedelta(weeks=weeks)
        )

    outlier = (
        visits.where("department_id = 1")
        .limit(1)
        .withColumn("visit_start", F.expr("TIMESTAMP_NTZ '2020-01-01'"))
    )
    baseline = forecast_total(visits)
    assert forecast_total(visits.union(outlier)) == pytest.approx(baseline, rel=0.02)
    assert forecast_total(get_recent_visits(78)) == pytest.approx(
        forecast_total(get_recent_visits(79)), rel=0.01
    )
    assert forecast_total(get_recent_visits(3)) == pytest.approx(baseline, rel=0.15)


def test_no_show_score_ignores_current_and_future_labels(spark, sample_dir):
    cutoff = datetime(2025, 10, 6).date()
    tables = load_dataframes(spark, sample_dir)
    scheduled_date = F.to_date("scheduled_start")
    override = F.when(
        (scheduled_date >= cutoff) & (F.col("visit_status") == "COMPLETED"), "NO_SHOW"
    )
    history_df = tables["clinical_visit"].where(scheduled_date <= cutoff)
    tables["clinical_visit"] = tables["clinical_visit"].withColumn(
        "visit_status", F.coalesce(override, "visit_status")
    )
    before, after = [
        to_pandas(
            models.no_show_model(spark, source)
            .join(history_df, "visit_id", "left_semi")
            .orderBy("visit_id")
        )
        for source in (sample_dir, tables)
    ]
    assert (before.no_show != after.no_show).any()
    np.testing.assert_allclose(before.probability, after.probability, atol=1e-6)


@pytest.mark.parametrize(
    ("table", "column", "fraud", "signal"),
    [
        (
            "visit_procedure",
            "unit_price",
            "CAST(unit_price * 1.5 AS DECIMAL(10,2))",
            "price_level",
        ),
        (
            "invoice",
            "total_amount",
            "CAST(total_amount * 2 AS DECIMAL(10,2))",
            "billed_over_charged",
        ),
        ("visit_diagnosis", "diagnosis_id", "560 + visit_id % 20", "diagnosis_rarity"),
    ],
)
def test_injected_fraud_ranks_first(spark, sample_dir, table, column, fraud, signal):
    sql = "SELECT provider_id FROM clinical_visit JOIN provider USING (provider_id) WHERE role = 'CARDIOLOGIST'"
    target_id = query(
        sample_dir, f"{sql} GROUP BY ALL ORDER BY count(*) DESC, provider_id"
    )[10]["provider_id"]
    tables = load_dataframes(spark, sample_dir)
    joined_df = tables[table].join(
        tables["clinical_visit"].select("visit_id", "provider_id"), "visit_id", "left"
    )
    tampered_col = F.when(F.col("provider_id") == target_id, F.expr(fraud)).otherwise(
        F.col(column)
    )
    tables[table] = joined_df.withColumn(column, tampered_col).drop("provider_id")
    scores = collect_rows(models.billing_anomaly_scores(spark, tables))
    assert len(scores) == tables["provider"].count()
    assert (
        scores[0]["provider_id"],
        scores[0]["main_signal"],
        scores[0]["needs_review"],
    ) == (target_id, signal, True)
    assert sum(row["needs_review"] for row in scores) <= len(scores) // 20


def test_anomaly_scores_are_finite_on_dirty_input(distributed, hostile_dir):
    scores = to_pandas(models.billing_anomaly_scores(distributed, hostile_dir))
    assert (
        len(scores) == len(query(hostile_dir, "FROM provider"))
        and np.isfinite(scores.anomaly_score).all()
    )
