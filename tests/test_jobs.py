"""End-to-end tests for jobs and exports: return values, written outputs and idempotent reruns."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from payrank.conventions import TIER_LABELS
from payrank.errors import InputError
from payrank.operators.features import require_unique_key
from payrank.operators.small_tables import collect_bounded
from payrank.plans import (
    billing,
    exports,
    jobs,
    offer_jobs,
    persons,
    scores,
    validation,
)
from payrank.plans.offer_jobs import negotiation_offer_job
from payrank.sources.json_files import read_json_export, write_json_arrays
from payrank.sources.tables import BILLS, PERSON_RAW
from tests.support import datasets, laws
from tests.support.comparing import (
    to_exported_json,
    assert_same_rows,
    json_arrays,
    json_lines,
    select_columns,
    records,
)
from tests.support.workbooks import make_workbook

on_all_portfolios = pytest.mark.datasets("sf0.01", "awkward", "empty")


def assert_scoring_exports(output_dir, data, scored, read=json_lines):
    document_ids = {row["fiscaldocument"] for row in records(scored)}
    bills = [
        row
        for row in data.rows("billing_transactions")
        if row["fiscaldocument"] in document_ids
    ]
    assert_same_rows(
        read(output_dir / "bills"),
        to_exported_json(select_columns(bills, BILLS.columns)),
    )
    assert_same_rows(read(output_dir / "scores"), to_exported_json(scored))


def test_rerun_overwrites_all_outputs(spark, data, dataset, tmp_path):
    jobs.tier_scoring_job(spark, dataset("sf0.001").path, str(tmp_path))
    result_df = jobs.tier_scoring_job(spark, data.path, str(tmp_path), json_arrays=True)

    assert_scoring_exports(tmp_path, data, result_df, read=json_arrays)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 3


def test_validation_report_matches_model_grid_metrics(spark, dataset, tmp_path):
    input_dir = dataset("stretched").path
    jobs.model_scoring_job(spark, input_dir, str(tmp_path), sizes=[3])
    report_df = spark.read.parquet(f"{tmp_path}/validation")
    assert_same_rows(report_df, validation.model_grid(spark, input_dir, sizes=[3]))


def test_offer_job_supports_categorical_model(spark, data):
    offers_df = negotiation_offer_job(spark, data.path, methods=["kmodes"], sizes=[3])
    segments = offers_df.select("method", "cluster", "nm_segmento").distinct().collect()
    assert sorted(segments) == [
        ("kmodes", *tier) for tier in enumerate(TIER_LABELS, start=1)
    ]


@pytest.mark.datasets("identical")
def test_identical_customers_get_no_model_or_offer(spark, data):
    offers = negotiation_offer_job(spark, data.path).collect()
    assert sorted(offers) == [(document_id, *[None] * 8) for document_id in "abc"]


def test_synthetic_scoring_job_scores_the_bills_it_exports(spark, data, tmp_path):
    result = records(jobs.synthetic_scoring_job(spark, data.path, str(tmp_path)))

    bills = billing.synthetic_billing_history(spark, data.path).collect()
    synthetic_data = datasets.build(tmp_path / "drawn", billing_transactions=bills)
    laws.assert_valid_score_card(result, synthetic_data.expected("billing_only_score"))
    assert_scoring_exports(tmp_path, synthetic_data, result)
    assert len(json_lines(tmp_path / "financial_health")) == len(result)


@pytest.mark.parametrize("share", [1.0, 0.1])
def test_workbook_rehearsal_job_scores_the_bills_it_exports(
    spark, data, tmp_path, share
):
    result = records(
        jobs.workbook_rehearsal_job(spark, data.path, str(tmp_path), share=share)
    )

    exported_persons = json_lines(tmp_path / "persons")
    assert len(exported_persons) == int(
        share * persons.workbook_ingest(spark, data.path).count()
    )
    person_rows = [(row.get("fiscalDocument"),) for row in exported_persons]
    person_data = datasets.build(tmp_path / "register", person_raw=person_rows)
    bills = billing.synthetic_billing_history(spark, person_data.path).collect()
    synthetic_data = datasets.build(tmp_path / "drawn", billing_transactions=bills)
    laws.assert_valid_score_card(result, synthetic_data.expected("billing_only_score"))
    assert_scoring_exports(tmp_path, synthetic_data, result)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 3


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (jobs.model_scoring_job, {"sizes": []}),
        (jobs.customer_extract_job, {}),
        (jobs.sampled_scoring_job, {}),
        (jobs.synthetic_scoring_job, {}),
        (negotiation_offer_job, {"sizes": []}),
        (offer_jobs.custom_indicator_offer_job, {"sizes": []}),
    ],
)
def test_jobs_accept_workbooks_as_person_source(spark, tmp_path, job, options):
    histories = {
        str(n): [(n, "PAGO")] * n + [(1.0, "NÃO PAGO")] * (n % 3) for n in range(1, 21)
    }
    workbook = make_workbook([PERSON_RAW.columns, *map(datasets.person, histories)])
    tables = {
        "extract_requests": [(1, "7")],
        "person_workbooks": [(1, "all.xlsx", None, workbook)],
    }
    table_data = datasets.make_portfolio(tmp_path / "typed", histories, **tables)
    workbook_data = datasets.make_portfolio(
        tmp_path / "uploaded", histories, person_raw=[], **tables
    )

    result = records(job(spark, workbook_data.path, workbooks=True, **options))

    assert result
    assert_same_rows(result, job(spark, table_data.path, **options))


@pytest.mark.parametrize("size", [0, 1, 100])
def test_json_array_files_are_valid_regardless_of_batch_boundaries(
    spark, configure, tmp_path, size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.sql.files.maxRecordsPerFile", "5")
    df = spark.range(size, numPartitions=4)

    write_json_arrays(df, str(tmp_path / "rows"))

    assert_same_rows(json_arrays(tmp_path / "rows"), df)
    reloaded_df = read_json_export(
        spark, str(tmp_path / "rows"), df.schema, arrays=True
    )
    assert_same_rows(reloaded_df, df)


def test_missing_column_fails_the_job(spark, tmp_path):
    data = datasets.two_kinds(tmp_path)
    incomplete_bills = data.query(
        "SELECT * EXCLUDE (dt_transacao) FROM billing_transactions"
    )
    data.database.from_arrow(incomplete_bills).write_parquet(BILLS.path(data.path))
    with pytest.raises(InputError, match="billing_transactions lacks .* dt_transacao"):
        jobs.model_scoring_job(spark, data.path)


@pytest.mark.parametrize(
    "job", [billing.billing_ledger_load, jobs.model_scoring_job, negotiation_offer_job]
)
def test_column_missing_from_later_file_fails_the_job(spark, tmp_path, job):
    data = datasets.identical(tmp_path)
    bills = data.query("FROM billing_transactions")
    bills_path = Path(BILLS.path(data.path))
    bills_path.unlink()
    bills_path.mkdir()
    for name in "ac":
        pq.write_table(bills, bills_path / f"{name}.parquet")
    assert not job(spark, data.path).isEmpty()

    pq.write_table(
        bills.drop_columns("nm_status_cobranca"), bills_path / "b with space.parquet"
    )
    with pytest.raises(
        InputError, match="lacks .* nm_status_cobranca in .*space.parquet"
    ):
        job(spark, data.path)


@pytest.mark.parametrize("keys", ["'a', 'a'", "'a', NULL"])
def test_rejects_null_and_duplicate_keys(spark, keys):
    with pytest.raises(InputError):
        require_unique_key(
            spark.sql(f"SELECT explode(array({keys})) AS fiscaldocument")
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(InputError, match="more than 1000 rules"):
        collect_bounded(spark.range(1_001), "rules")


def test_initial_refresh_reads_all_scored_bills_from_ledger(
    spark, data, tmp_path, monkeypatch
):
    def score_spy(bills_df, persons_df, original_score=offer_jobs.score_customers):
        input_files.extend(bills_df.inputFiles())
        return original_score(bills_df, persons_df)

    input_files = []
    monkeypatch.setattr(offer_jobs, "score_customers", score_spy)

    first_run_df = offer_jobs.portfolio_refresh_job(spark, data.path, str(tmp_path))

    assert input_files and all("/ledger/" in file for file in input_files)
    assert_same_rows(
        offer_jobs.portfolio_refresh_job(spark, data.path, str(tmp_path)), first_run_df
    )
