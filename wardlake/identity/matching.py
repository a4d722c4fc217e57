"""Patient record linkage using shared identifiers and fuzzy name matching."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import fold
from wardlake.operators import lookup
from wardlake.operators.components import with_component
from wardlake.operators.similarity import find_similar_texts
from wardlake.sources import Source, materialize, open_tables

# Placeholder values the front desk enters for an unknown birth date or email address.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
PLACEHOLDER_EMAIL_PREFIX = "none@"
MIN_PHONE_DIGITS = 7


def duplicate_patient_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find patient pairs with the same birth date, one identical name and the other within edit distance 2.

    Names are trimmed and lowercased. Distinct spellings are matched first and then joined back to
    patients, which avoids generating patient pairs that are not in the result.
    """
    normalized_names = {
        column: F.lower(F.trim(column)) for column in ("first_name", "last_name")
    }
    patients = (
        open_tables(spark, source)["patient"]
        .withColumns(normalized_names)
        .filter(
            (F.col("first_name") != "")
            & (F.col("last_name") != "")
            & (F.col("date_of_birth") != PLACEHOLDER_BIRTH_DATE)
        )
    )
    unpivot_expr = "stack(2, true, first_name, last_name, false, last_name, first_name) AS (same_first, shared, text)"
    name_records = patients.selectExpr("patient_id", "date_of_birth", unpivot_expr)
    blocking_keys = ["date_of_birth", "same_first", "shared"]
    spelling_counts = materialize(name_records.groupBy(*blocking_keys, "text").count())

    exact_matches = spelling_counts.filter("same_first AND count > 1").selectExpr(
        *blocking_keys, "text", "text AS other", "0 AS distance"
    )
    matches = materialize(
        find_similar_texts(spelling_counts.drop("count"), blocking_keys).unionByName(
            exact_matches
        )
    )
    left_records = materialize(lookup(name_records, matches, [*blocking_keys, "text"]))
    right_records = name_records.withColumnsRenamed(
        {"patient_id": "partner_id", "text": "other"}
    )
    return (
        lookup(left_records, right_records, [*blocking_keys, "other"])
        .filter("distance > 0 OR patient_id < partner_id")
        .select(
            F.least("patient_id", "partner_id").alias("patient_a"),
            F.greatest("patient_id", "partner_id").alias("patient_b"),
            "date_of_birth",
            F.when(F.col("same_first"), 0)
            .otherwise(F.col("distance"))
            .alias("first_distance"),
            F.when(F.col("same_first"), F.col("distance"))
            .otherwise(0)
            .alias("last_distance"),
        )
    )


def _extract_identifiers(patients: DataFrame) -> DataFrame:
    """Return one row per patient and match key. Email and phone keys include the birth date."""
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace("phone", "[^0-9]+", "")
    birth_date = F.col("date_of_birth").cast("string")
    identifiers = F.array(
        F.when(F.col("mrn") != "", F.concat(F.lit("m"), fold("mrn"))),
        F.when(
            (email != "") & ~email.startswith(PLACEHOLDER_EMAIL_PREFIX),
            F.concat(F.lit("e"), birth_date, email),
        ),
        F.when(
            F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("p"), birth_date, phone)
        ),
    )
    return patients.select(
        "patient_id", F.explode(identifiers).alias("identifier")
    ).dropna()


def patient_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Build a master patient index that maps each record to its cluster's minimum ID and size.

    Records are linked transitively by MRN, or by birth date combined with email or phone. Patients
    that share an identifier are linked to the minimum patient ID in the group rather than pairwise,
    so an identifier shared by n patients produces n - 1 edges.
    """
    db = open_tables(spark, source)
    identifiers = materialize(_extract_identifiers(db["patient"]))
    identifier_stats = identifiers.groupBy("identifier").agg(
        F.min("patient_id").alias("lowest"), F.count("*").alias("holders")
    )
    edges = lookup(
        identifiers, identifier_stats.filter("holders > 1"), "identifier"
    ).select("patient_id", "lowest")
    members = with_component(db.ids("patient"), "patient_id", edges, "master_id")
    duplicate_counts = (
        members.filter("master_id <> patient_id")
        .groupBy("master_id")
        .agg(F.count("*").alias("others"))
    )
    return lookup(members, materialize(duplicate_counts), "master_id", "left").select(
        "patient_id", "master_id", (F.zeroifnull("others") + 1).alias("cluster_size")
    )
