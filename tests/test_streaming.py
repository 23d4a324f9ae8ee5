"""Test that streaming results are independent of micro-batch boundaries, crashes and restarts."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from payrank.catalog import JOBS
from payrank.conventions import DEFAULT_RUN_DATE
from payrank.errors import InputError
from payrank.operators.persons import normalize_persons
from payrank.plans.persons import workbook_ingest
from payrank.stores.keyed import StepFolders
from payrank.streaming.bills import stream_score_refresh
from payrank.streaming.offers import stream_offer_lookup
from payrank.streaming.persons import stream_person_intake
from tests.support import datasets
from tests.support.comparing import assert_same_rows, json_lines

STREAMED_TABLES = {
    "stream_customer_summary": "billing_transactions",
    "stream_monthly_totals": "billing_transactions",
    "stream_billing_dedup": "billing_transactions",
    "stream_score_refresh": "billing_transactions",
    "stream_open_debt": "billing_updates",
    "stream_offer_lookup": "extract_requests",
    "stream_person_intake": "person_workbooks",
}


def expected_result(spark, job_name, data):
    if job_name != "stream_person_intake":
        return data.expected(job_name)
    raw_df = workbook_ingest(spark, data.path)
    return normalize_persons(raw_df, DEFAULT_RUN_DATE, keep=["id_arquivo", "sheet_row"])


def test_rejects_single_file_source_modified_after_streaming(spark, tmp_path):
    job = JOBS["stream_billing_dedup"]
    bills = [datasets.make_bill(1, "a"), datasets.make_bill(2, "a")]
    data = datasets.build(tmp_path, billing_transactions=bills[:1])
    job(spark, data.path, f"{tmp_path}/out")

    datasets.build(tmp_path, billing_transactions=bills)

    with pytest.raises(InputError, match="has changed since it was streamed"):
        job(spark, data.path, f"{tmp_path}/out")


@pytest.mark.parametrize(("name", "broken"), [("awkward", 3), ("empty", 0)])
def test_intake_processes_each_file_exactly_once(
    spark, dataset, name, broken, tmp_path
):
    data = dataset(name)
    for _ in range(2):
        result_df = stream_person_intake(spark, data.path, str(tmp_path))
    assert_same_rows(result_df, expected_result(spark, "stream_person_intake", data))
    assert (
        StepFolders(spark, f"{tmp_path}/quarantine", "reason string").read().count()
        == broken
    )


def test_each_batch_publishes_full_score_snapshot(spark, data, tmp_path):
    stream_score_refresh(spark, data.path, str(tmp_path), batches=3)
    snapshots = spark.read.parquet(f"{tmp_path}/scores").groupBy("step")
    assert sorted(snapshots.max("num_score").collect()) == [
        (0, 1.0),
        (1, 1.0),
        (2, 1.0),
    ]


def test_offer_lookup_writes_responses_as_json(spark, data, tmp_path):
    stream_offer_lookup(spark, data.path, str(tmp_path))
    answered_ids = sorted(
        response["id_pedido"] for response in json_lines(tmp_path / "answers")
    )
    assert answered_ids == sorted(
        request["id_pedido"] for request in data.rows("extract_requests")
    )
