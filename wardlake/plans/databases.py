"""Databases in the Spark catalog, which every session of the application can query by name."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.loading.database import build_database
from wardlake.loading.normal_form import normal_form
from wardlake.operators import union_all
from wardlake.reports.catalog import BILLING_VIEW, BLOOD_PRESSURE_VIEW
from wardlake.schema import NORMAL_TABLES
from wardlake.sources import Source, open_tables, output_store

_VIEWS = {
    BILLING_VIEW: """
        SELECT name AS department_name, left(string(date(visit_start)), 7) AS billing_month,
               count(*) AS total_invoices, sum(total_amount) AS total_billed_amount,
               sum(paid_amount) AS total_paid_amount
        FROM {database}.invoice
        JOIN {database}.clinical_visit USING (visit_id)
        JOIN {database}.department USING (department_id)
        GROUP BY ALL
        ORDER BY billing_month, department_name
    """,
    BLOOD_PRESSURE_VIEW: """
        SELECT patient_id, concat(first_name, ' ', last_name) AS patient_name, visit_id, visit_start AS visit_date,
               systolic_bp, diastolic_bp
        FROM {database}.visit_vitals
        JOIN {database}.clinical_visit USING (visit_id)
        JOIN {database}.patient USING (patient_id)
        ORDER BY patient_id, visit_date, visit_id, systolic_bp, diastolic_bp
    """,
}
_BILLED_AMOUNT_COLUMNS = {
    "invoice": "total_amount",
    BILLING_VIEW: "total_billed_amount",
}


def register_database(
    spark: SparkSession, source: Source, name: str, output: str | None = None
) -> None:
    """Register the normalized tables of ``source`` and two permanent views as the catalog database ``name``.

    Published tables are registered in place; the rest are first written to ``output``. Re-registering
    updates the table locations and deletes nothing. A session that has already read a table needs
    ``REFRESH TABLE`` to see the change.
    """
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is no database name: use letters, digits and underscores"
        )
    db = normal_form(open_tables(spark, source))
    quoted_name = f"`{name}`"
    store = output_store(db, output)
    unpublished = {
        table: db[table] for table in NORMAL_TABLES if not db.folder_of(table)
    }
    store.run_step(
        "copy", db.fingerprint(NORMAL_TABLES), lambda: store.write_all(unpublished)
    )
    copies = open_tables(spark, store)

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_name} LOCATION :path",
        args={"path": f"{store.folder.uri}/_catalog"},
    )
    for table, spec in NORMAL_TABLES.items():
        sql_args = {"path": db.folder_of(table) or copies.folder_of(table)}
        if spark.catalog.tableExists(f"{quoted_name}.{table}"):
            spark.sql(
                f"ALTER TABLE {quoted_name}.{table} SET LOCATION :path", args=sql_args
            )
        else:
            schema_ddl = spec.schema.toDDL()
            spark.sql(
                f"CREATE TABLE {quoted_name}.{table} ({schema_ddl}) USING parquet LOCATION :path",
                args=sql_args,
            )
    for view, definition in _VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_name}.{view} AS {definition.format(database=quoted_name)}"
        )


def _build_inventory(spark: SparkSession, label: str, database: str) -> DataFrame:
    views = {row.viewName for row in spark.sql(f"SHOW VIEWS IN `{database}`").collect()}

    def summarize_object(name: str) -> DataFrame:
        return spark.table(f"`{database}`.{name}").select(
            F.lit(label).alias("database_label"),
            F.lit(name).alias("object_name"),
            F.lit("VIEW" if name in views else "TABLE").alias("object_kind"),
            F.count("*").alias("row_count"),
            (
                F.sum(_BILLED_AMOUNT_COLUMNS[name])
                if name in _BILLED_AMOUNT_COLUMNS
                else F.lit(None)
            )
            .cast("decimal(30,2)")
            .alias("billed"),
        )

    return union_all(map(summarize_object, [*NORMAL_TABLES, *_VIEWS]))


def named_database(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    raw_name: str = "clinic_raw",
    clean_name: str = "clinic_clean",
) -> DataFrame:
    """Register the raw database and the clean one built from it, and return their inventory from a new session."""
    if raw_name.lower() == clean_name.lower():
        raise ValueError("The two databases need different names")
    db = open_tables(spark, source)
    register_database(spark, db, raw_name, output and f"{output}/raw")
    register_database(
        spark,
        build_database(db, output and f"{output}/built"),
        clean_name,
        output and f"{output}/clean",
    )
    new_session = spark.newSession()
    return _build_inventory(new_session, "raw", raw_name).union(
        _build_inventory(new_session, "clean", clean_name)
    )
