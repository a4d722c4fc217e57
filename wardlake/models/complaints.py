"""Predict a diagnosis code from chief complaint text.

The model is naive Bayes over unigrams and bigrams. It is stored as a term count table that
complaints are joined to, so the vocabulary size is not limited.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import has_code
from wardlake.models.fitting import publish_predictions
from wardlake.operators import lookup, union_all
from wardlake.sources import Source, materialize, open_tables

SMOOTHING = 0.3


def _extract_terms() -> Column:
    """Explode ``chief_complaint`` into one row per distinct unigram and bigram."""
    words = F.regexp_extract_all(F.lower("chief_complaint"), F.lit(r"[\p{L}\p{N}]+"), 0)
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    return F.explode(F.array_distinct(F.concat(words, F.array_compact(bigrams)))).alias(
        "term"
    )


def _predict_diagnoses(
    complaints: DataFrame, train_df: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Predict a ``suggestion`` for each distinct complaint from the ``count`` per ``term`` and ``diagnosis``.

    Each diagnosis gets a base score that treats all of the complaint's in-vocabulary terms as unseen, plus
    evidence from the terms it co-occurred with in training. Among diagnoses without evidence, only the
    top-scoring one is a candidate, and it depends only on the number of in-vocabulary terms.
    """
    vocabulary = term_counts.select("term").distinct()
    totals = term_counts.groupBy("diagnosis").agg(F.sum("count").alias("size"))
    unseen_log_prob = -F.log(
        F.zeroifnull("size") / SMOOTHING + max(vocabulary.count(), 1)
    )
    priors = (
        train_df.groupBy("diagnosis")
        .agg(F.log(F.sum("count")).alias("prior"))
        .join(totals, "diagnosis", "left")
    )
    labels = materialize(
        priors.select("diagnosis", "prior", unseen_log_prob.alias("unseen"))
    )

    def build_candidate(label: Column, evidence: Column | float) -> Column:
        score = label.prior + F.col("known") * label.unseen + evidence
        return F.struct(
            F.round(-score, 9).alias("loss"), label.diagnosis.alias("diagnosis")
        )

    terms = complaints.select("chief_complaint", _extract_terms())
    known_counts = (
        lookup(terms, vocabulary, "term", "left_semi")
        .groupBy("chief_complaint")
        .agg(F.count("*").alias("known"))
    )
    lengths = complaints.join(known_counts, "chief_complaint", "left").fillna(
        0, "known"
    )
    # The size of this list is bounded by the diagnosis catalogue.
    all_labels = labels.agg(F.collect_list(F.struct("*"))).scalar()
    distinct_lengths = (
        lengths.select("known").distinct().withColumn("labels", all_labels)
    )
    default_candidate = F.array_min(
        F.transform("labels", lambda label: build_candidate(label, 0.0))
    )
    defaults = distinct_lengths.select("known", default_candidate.alias("option"))

    matches = lookup(terms, term_counts, "term").groupBy("chief_complaint", "diagnosis")
    evidence_df = matches.agg(
        F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("evidence")
    ).join(labels, "diagnosis")
    candidate = build_candidate(F.struct(*labels.columns), F.col("evidence"))
    scored = evidence_df.join(lengths, "chief_complaint").withColumn(
        "option", candidate
    )
    candidates = union_all(
        df.select("chief_complaint", "option")
        for df in (scored, lengths.join(defaults, "known"))
    )
    return candidates.groupBy("chief_complaint").agg(
        F.min("option")["diagnosis"].alias("suggestion")
    )


def diagnosis_from_complaint(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the primary diagnosis of each visit on or after ``cutoff`` from its chief complaint alone.

    Visits with the same complaint and diagnosis are aggregated into one weighted training example. The
    model is published as ``term_counts``. Ties are broken by the lowest diagnosis id.
    """
    db = open_tables(spark, source)
    actual = F.col("actual_diagnosis_id")
    primary = db["visit_diagnosis"].filter(has_code("diagnosis_role", "PRIMARY"))
    primary = lookup(primary, db.ids("diagnosis"), "diagnosis_id", "left_semi")
    visits = materialize(
        db["clinical_visit"]
        .filter(F.isnotnull("visit_start") & (F.trim("chief_complaint") != ""))
        .select(
            "visit_id",
            "chief_complaint",
            (F.to_date("visit_start") < cutoff).alias("training"),
        )
        .join(
            primary.groupBy("visit_id").agg(
                F.min("diagnosis_id").alias("actual_diagnosis_id")
            ),
            "visit_id",
            "left",
        )
    )
    train_visits = visits.filter(F.col("training") & actual.isNotNull())
    train_df = materialize(
        train_visits.groupBy("chief_complaint", actual.alias("diagnosis")).count()
    )
    by_term = train_df.select("diagnosis", "count", _extract_terms()).groupBy(
        "term", "diagnosis"
    )
    term_counts = materialize(by_term.agg(F.sum("count").alias("count")))
    test_visits = visits.filter("NOT training")
    suggestions = materialize(
        _predict_diagnoses(
            materialize(test_visits.select("chief_complaint").distinct()),
            train_df,
            term_counts,
        )
    )
    scored = lookup(test_visits, suggestions, "chief_complaint", "left")

    def compute_metrics(predictions: DataFrame) -> DataFrame:
        return predictions.withColumn(
            "commonest", train_visits.select(F.mode(actual, True)).scalar()
        ).agg(
            F.count(actual).alias("n_scored"),
            F.avg((actual == F.col("predicted_diagnosis_id")).cast("int")).alias(
                "accuracy"
            ),
            F.avg((actual == F.col("commonest")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )

    predictions = scored.select(
        "visit_id", actual, F.col("suggestion").alias("predicted_diagnosis_id")
    )
    return publish_predictions(
        output, predictions, compute_metrics, term_counts=term_counts
    )
