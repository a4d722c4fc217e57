"""Detect billing anomalies by comparing each provider with peers in the same role.

Every signal is a mean over a provider's observations, such as the rarity of each procedure they
perform. It is converted to a z-score against the peer mean, using the sampling variance at that
provider's volume plus the typical between-provider variance. This avoids flagging low-volume
providers for random noise, or high-volume providers for negligible differences.
"""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import charge, fold, is_not_void
from wardlake.operators import lookup, union_all
from wardlake.session import run_concurrently
from wardlake.sources import Source, Tables, materialize, open_tables

SIGNALS = (
    "procedure_rarity",
    "diagnosis_rarity",
    "price_level",
    "procedures_per_visit",
    "billed_over_charged",
)
_PROVIDER_KEY = ["peer_group", "provider_id"]

# Median of chi-squared with one degree of freedom. Converts a median squared deviation to a variance.
_CHI_SQUARED_MEDIAN = 0.455


def _compute_moments(
    df: DataFrame, signal: str, value: Column, weight: Column | int = 1
) -> DataFrame:
    """Compute the weighted count (``n``), sum (``total``) and sum of squares (``squares``) per provider."""
    terms = {
        "n": F.lit(weight),
        "total": value * weight,
        "squares": value * value * weight,
    }
    moments = (
        df.filter(value.isNotNull())
        .groupBy(_PROVIDER_KEY)
        .agg(*[F.sum(terms[name]).alias(name) for name in terms])
    )
    return moments.withColumn("signal", F.lit(signal))


def _clipped_log_ratio(actual_col: str, expected_col: str, max_factor: float) -> Column:
    """Return the log ratio in base ``max_factor``, clipped to [-1, 1] so one mistyped amount cannot flag a provider."""
    log_ratio = (F.log(actual_col) - F.log(expected_col)) / log(max_factor)
    return log_ratio / F.greatest(F.abs(log_ratio), F.lit(1))


def _compute_rarity_moments(
    code_counts: DataFrame, code_col: str, signal: str
) -> DataFrame:
    """Compute each provider's moments of code surprisal among peers. The catalogue size bounds the window partition."""
    peer_counts = code_counts.groupBy("peer_group", code_col).agg(
        F.sum("count").alias("uses")
    )
    surprisal = -F.log(
        F.col("uses") / F.sum("uses").over(Window.partitionBy("peer_group"))
    )
    scored = lookup(
        code_counts,
        peer_counts.withColumn("surprise", surprisal),
        ["peer_group", code_col],
    )
    return _compute_moments(scored, signal, F.col("surprise"), F.col("count"))


def _compute_signal_moments(
    db: Tables, peers: DataFrame, max_factor: float
) -> DataFrame:
    """Compute moments for all signals. Prices and amounts are log-transformed, so non-positive values are ignored."""
    visits = lookup(
        db["clinical_visit"].select("visit_id", "provider_id"), peers, "provider_id"
    )

    def join_visits_and_catalogue(
        table: str, catalogue: str, code_col: str
    ) -> DataFrame:
        return lookup(
            lookup(db[table], visits, "visit_id"),
            db[catalogue],
            code_col,
            keys_like=db[table],
        )

    procedures = join_visits_and_catalogue(
        "visit_procedure", "procedure_master", "procedure_id"
    )
    diagnoses = join_visits_and_catalogue(
        "visit_diagnosis", "diagnosis", "diagnosis_id"
    )
    by_visit = db["visit_procedure"].groupBy("visit_id")
    charges = by_visit.agg(F.count("*").alias("rows"), F.sum(charge()).alias("charged"))
    invoice_totals = (
        db["invoice"]
        .filter(is_not_void())
        .groupBy("visit_id")
        .agg(F.sum("total_amount").alias("billed"))
    )
    inputs = [
        procedures.groupBy(
            *_PROVIDER_KEY, "procedure_id", "base_price", "unit_price"
        ).count(),
        diagnoses.groupBy(*_PROVIDER_KEY, "diagnosis_id").count(),
        visits.join(charges, "visit_id")
        .join(invoice_totals, "visit_id", "left")
        .drop("visit_id"),
    ]
    procedure_counts, diagnosis_counts, visit_totals = run_concurrently(
        db.spark, materialize, inputs
    ).values()
    return union_all(
        [
            _compute_rarity_moments(
                procedure_counts, "procedure_id", "procedure_rarity"
            ),
            _compute_rarity_moments(
                diagnosis_counts, "diagnosis_id", "diagnosis_rarity"
            ),
            _compute_moments(
                procedure_counts,
                "price_level",
                _clipped_log_ratio("unit_price", "base_price", max_factor),
                F.col("count"),
            ),
            _compute_moments(visit_totals, "procedures_per_visit", F.log("rows")),
            _compute_moments(
                visit_totals,
                "billed_over_charged",
                _clipped_log_ratio("billed", "charged", max_factor),
            ),
        ]
    )


def _compute_z_scores(moments: DataFrame) -> DataFrame:
    """Compute ``z`` per provider and signal: the provider mean minus the peer mean, in standard deviations."""
    group_cols = ["peer_group", "signal"]
    mean = F.sum("total") / F.sum("n")
    variance = F.sum("squares") / F.sum("n") - mean * mean
    peer_stats = moments.groupBy(group_cols).agg(
        mean.alias("mean"), variance.alias("variance")
    )
    deviations = lookup(moments, peer_stats, group_cols).withColumns(
        {
            "excess": F.col("total") / F.col("n") - F.col("mean"),
            "sampling": F.col("variance") / F.col("n"),
        }
    )
    # Use the median so that outliers do not inflate the between-provider variance they are scored against.
    between_variance = F.percentile_approx(
        F.pow("excess", 2) / _CHI_SQUARED_MEDIAN - F.col("sampling"), 0.5
    )
    group_variances = materialize(
        deviations.groupBy(group_cols).agg(
            F.greatest(between_variance, F.lit(1e-6)).alias("between")
        )
    )
    z = F.col("excess") / F.sqrt(F.col("sampling") + F.col("between"))
    return lookup(deviations, group_variances, group_cols).select(
        "provider_id", "signal", z.alias("z")
    )


def billing_anomaly_scores(
    spark: SparkSession,
    source: Source,
    *,
    review_threshold: float = 4.0,
    max_factor: float = 2.0,
) -> DataFrame:
    """Score each provider's deviation from their peers on five billing signals, highest score first.

    The signals are rare procedures, rare diagnoses, prices above list, many procedures per visit and
    invoices that exceed the underlying charges. Each has a z-score column, null without observations.
    ``anomaly_score`` is the L2 norm of the positive z-scores, ``main_signal`` names the largest, and
    ``needs_review`` is true when the score is at least ``review_threshold``. Each price or billed amount
    is clipped to within a factor of ``max_factor`` of its expected value.
    """
    db = open_tables(spark, source)
    peers = db["provider"].select(
        "provider_id", F.nvl(fold("role"), F.lit("UNKNOWN")).alias("peer_group")
    )
    positive_z = F.when(F.col("z") > 0, F.col("z"))
    scores = (
        _compute_z_scores(materialize(_compute_signal_moments(db, peers, max_factor)))
        .groupBy("provider_id")
        .agg(
            *[
                F.max(F.when(F.col("signal") == signal, F.col("z"))).alias(
                    f"{signal}_z"
                )
                for signal in SIGNALS
            ],
            F.sqrt(F.sum(positive_z * positive_z)).alias("anomaly_score"),
            F.max_by("signal", positive_z).alias("main_signal"),
        )
    )
    return (
        peers.join(scores, "provider_id", "left")
        .fillna(0.0, "anomaly_score")
        .withColumn("needs_review", F.col("anomaly_score") >= review_threshold)
        .orderBy(F.desc("anomaly_score"), "provider_id")
    )
