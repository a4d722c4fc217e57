"""The patient upsert does not shuffle unchanged rows, regardless of how many rows it updates."""

import json
import re
from collections import Counter

import pytest

from tests.support import append_parquet_file, settings, collect_tuples, written_plans
from wardlake import maintenance

# All patients and registrations in this module are synthetic.
EDGE_CASE_PATIENTS = [
    (None, "NO-ID"),
    (-1, None),
    (-2, "TWICE"),
    (-2, "TWICE"),
    (-3, "SHARED"),
    (-4, "shared"),
]


@pytest.mark.parametrize("threshold", ["16k", "10m"])
def test_upsert_handles_edge_cases_without_shuffling_unchanged_patients(
    spark, tmp_path, threshold
):
    patients = [*((i, f"M{i}") for i in range(20_000)), *EDGE_CASE_PATIENTS]
    incoming_mrns = [
        *(f"m{i}" for i in range(0, 20_000, 10)),
        "NO-ID",
        "TWICE",
        "SHARED",
        "NEW",
        None,
    ]
    insert = {"change_type": "INSERT", "target_table": "patient"}
    payloads = [json.dumps({"mrn": mrn, "last_name": "Sent"}) for mrn in incoming_mrns]
    append_parquet_file(
        tmp_path,
        "patient",
        [{"patient_id": id_, "mrn": mrn, "last_name": "Kept"} for id_, mrn in patients],
    )
    append_parquet_file(
        tmp_path,
        "change_request",
        [insert | {"request_id": n, "payload": p} for n, p in enumerate(payloads)],
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), written_plans() as plans:
        upserted_df = maintenance.patient_upsert(spark, str(tmp_path))

    updated_ids = {*range(0, 20_000, 10), -2, -4}
    expected = [
        (
            (*row, "Sent", "UPDATED")
            if row[0] in updated_ids
            else (*row, "Kept", "UNCHANGED")
        )
        for row in patients
    ]
    expected += [
        (20_000, "NO-ID", "Sent", "INSERTED"),
        (20_001, "NEW", "Sent", "INSERTED"),
    ]
    assert Counter(
        collect_tuples(upserted_df, "patient_id", "mrn", "last_name", "outcome")
    ) == Counter(expected)

    plan_tree, _, plan_details = plans[-1].partition("\n\n")
    patient_scan_ids = re.findall(
        r"(\(\d+\)) Scan parquet.*\n.*last_name.*\n.*\nLocation: .*/patient.parquet",
        plan_details,
    )
    branches = re.split(r"(?<=Scan parquet) +(\(\d+\))", plan_tree)
    patient_branches = [
        branch
        for branch, scan_id in zip(branches[::2], branches[1::2])
        if scan_id in patient_scan_ids
    ]
    assert patient_branches and not any(
        " Exchange" in branch for branch in patient_branches
    )
    assert ("_block_" in plan_details) == (threshold == "16k")
