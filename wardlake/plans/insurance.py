"""From raw tables to the insurance reports, by way of the normal form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.insurance import payer_revenue_mix, payer_summary, visit_coverage
from wardlake.loading.normal_form import normal_form
from wardlake.schema import NORMAL_TABLES
from wardlake.session import run_concurrently
from wardlake.sources import Source, TableFiles, Tables, open_tables, output_store


def _verify_coverages(db: Tables) -> None:
    for key in NORMAL_TABLES["insurance_coverage"].foreign_keys:
        referred = db["insurance_coverage"].select(key.column).distinct()
        if missing := referred.join(
            db.ids(key.parent), key.column, "left_anti"
        ).first():
            raise ValueError(
                f"A coverage refers to {key.parent} {missing[0]}, which does not exist"
            )


def insurance_load_and_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the database with separate plan and coverage tables, write the insurance reports, and sum up payers.

    The fourteen flat tables appear together, and only if every coverage refers to a patient and a plan
    among them. Coverages without a plan id go to ``quarantine``. The reports read nothing but the
    published tables, and a restart keeps those that are finished.
    """
    raw = open_tables(spark, source)
    store = output_store(raw, output)
    inputs = raw.fingerprint(NORMAL_TABLES)

    def load() -> dict[str, TableFiles]:
        flat = normal_form(raw)
        without_plan = raw["insurance_coverage"].filter(F.isnull("plan_id"))
        written = store.write_all(
            {**{name: flat[name] for name in NORMAL_TABLES}, "quarantine": without_plan}
        )
        _verify_coverages(
            open_tables(
                spark, {name: store.read(written[name]) for name in NORMAL_TABLES}
            )
        )
        return written

    store.run_step("publish normal form", inputs, load)
    published = open_tables(spark, store)
    reports = {
        report.__name__: report
        for report in (visit_coverage, payer_revenue_mix, payer_summary)
    }

    def write(name: str) -> None:
        store.run_step(
            name,
            inputs,
            lambda: {name: store.write(name, reports[name](spark, published))},
        )

    run_concurrently(spark, write, reports)
    return store["payer_summary"]
