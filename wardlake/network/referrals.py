"""Provider centrality and community detection based on patient handovers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.clinical.pathways import filter_completed_visits
from wardlake.operators import lookup, running
from wardlake.operators.communities import detect_communities
from wardlake.operators.pagerank import pagerank
from wardlake.sources import Source, Tables, materialize, open_tables


def count_provider_transitions(db: Tables) -> DataFrame:
    """Count handovers from a ``sender`` to a different ``receiver`` across a patient's consecutive completed visits."""
    visits = lookup(
        filter_completed_visits(db["clinical_visit"]),
        db.ids("provider"),
        "provider_id",
        "left_semi",
    )
    visits = visits.select(
        "patient_id", "visit_start", "visit_id", F.col("provider_id").alias("receiver")
    )
    transitions = running(
        visits,
        ["patient_id"],
        ["visit_start", "visit_id"],
        previous={"sender": "receiver"},
    )
    return (
        transitions.filter("sender <> receiver")
        .groupBy("sender", "receiver")
        .agg(F.count("*").alias("handovers"))
    )


def provider_referral_rank(
    spark: SparkSession, source: Source, *, damping: float = 0.85
) -> DataFrame:
    """Return each provider's inbound and outbound handover counts and PageRank ``score`` in the handover graph."""
    db = open_tables(spark, source)
    edges = materialize(count_provider_transitions(db))
    totals = (
        edges.selectExpr(
            "stack(2, receiver, handovers, 0L, sender, 0L, handovers) AS (provider_id, received, sent)"
        )
        .groupBy("provider_id")
        .agg(
            F.sum("received").alias("handovers_in"),
            F.sum("sent").alias("handovers_out"),
        )
    )
    scores = pagerank(db.ids("provider"), edges, damping).withColumnRenamed(
        "node", "provider_id"
    )
    return (
        scores.join(totals, "provider_id", "left")
        .fillna(0)
        .select(*totals.columns, "score")
    )


def provider_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect provider communities in the handover graph, each identified by its lowest provider id.

    ``edge_weight`` counts a provider's handovers in both directions. Isolated providers form singleton communities.
    """
    db = open_tables(spark, source)
    communities = detect_communities(count_provider_transitions(db)).withColumnRenamed(
        "node", "provider_id"
    )
    providers = db.ids("provider").join(communities, "provider_id", "left")
    return providers.select(
        "provider_id",
        F.zeroifnull("degree").alias("edge_weight"),
        F.coalesce("community", "provider_id").alias("community_id"),
    )
