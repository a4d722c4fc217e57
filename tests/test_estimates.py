"""Tests that sketches and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil, sqrt
from statistics import mean

from tests.support import assert_same_rows, query_expected_rows, collect_rows
from wardlake import estimates
from wardlake.sources import open_tables


def test_approx_distinct_patients_within_tolerance_at_every_grouping_level(clinic):
    spark, data_dir = clinic
    exact_rows = query_expected_rows(data_dir, "exact_distinct_patients")
    approx_rows = collect_rows(estimates.approx_distinct_patients(spark, data_dir))
    estimates_by_key = {
        (row["department_id"], row["visit_month"], row["n_visits"]): row[
            "approx_patients"
        ]
        for row in approx_rows
    }
    assert len(approx_rows) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates_by_key[
            row["department_id"], row["visit_month"], row["n_visits"]
        ]
        assert abs(estimate - row["patients"]) <= max(0.05 * row["patients"], 2)


def test_approx_quantiles_within_rank_tolerance(clinic):
    spark, data_dir = clinic
    groups = query_expected_rows(data_dir, "sorted_invoice_amounts")
    amounts_by_group = {
        (row["department_id"], row["visit_year"]): row["amounts"] for row in groups
    }
    approx_rows = collect_rows(estimates.approx_invoice_quantiles(spark, data_dir))
    assert len(approx_rows) == len(groups)
    for row in approx_rows:
        amounts = amounts_by_group[row["department_id"], row["visit_year"]]
        assert row["n_invoices"] == len(amounts)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(amounts, row[column]) + 1
            max_rank = bisect_right(amounts, row[column])
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_stratified_sample_has_exact_sizes_and_is_unbiased(clinic):
    spark, data_dir = clinic
    population = query_expected_rows(data_dir, "sampling_frame")
    invoices_by_id = {row["invoice_id"]: row for row in population}
    sample = collect_rows(estimates.invoice_audit_sample(spark, data_dir))
    assert all(
        row.items() <= invoices_by_id[row["invoice_id"]].items() for row in sample
    )
    assert len({row["invoice_id"] for row in sample}) == len(sample)
    expected_sizes = {
        (row["department_id"], row["issue_year"]): ceil(row["stratum_size"] / 50)
        for row in population
    }
    assert (
        Counter((row["department_id"], row["issue_year"]) for row in sample)
        == expected_sizes
    )
    for rank_column in ("by_id", "by_amount"):
        assert abs(
            mean(invoices_by_id[row["invoice_id"]][rank_column] for row in sample) - 0.5
        ) <= 1.5 / sqrt(len(sample))


def test_sample_is_independent_of_row_order(spark, sample_dir):
    db = open_tables(spark, sample_dir)
    shuffled_tables = {
        name: db[name].repartition(5)
        for name in ("invoice", "clinical_visit", "department")
    }
    assert_same_rows(
        estimates.invoice_audit_sample(spark, shuffled_tables),
        estimates.invoice_audit_sample(spark, sample_dir),
    )
