"""Tests that large JSON exports are compressed without changing their records."""

import gzip
import json

import pytest

from payrank.plans import billing, jobs
from payrank.sources import json_files
from tests.support.comparing import to_exported_json, assert_same_rows, json_lines


def read_compressed_records(folder, arrays):
    contents = [gzip.decompress(file.read_bytes()) for file in folder.glob("part-*")]
    if arrays:
        return [row for content in contents for row in json.loads(content)]
    return [json.loads(line) for content in contents for line in content.splitlines()]


@pytest.mark.parametrize("arrays", [False, True])
def test_exports_above_row_threshold_are_gzipped(
    spark, data, tmp_path, monkeypatch, arrays
):
    monkeypatch.setattr(json_files, "MAX_PLAIN_ROWS", 10)

    scores_df = jobs.synthetic_scoring_job(
        spark, data.path, str(tmp_path), json_arrays=arrays
    )

    bills_df = billing.synthetic_billing_history(spark, data.path)
    assert_same_rows(
        read_compressed_records(tmp_path / "bills", arrays), to_exported_json(bills_df)
    )
    assert_same_rows(
        read_compressed_records(tmp_path / "scores", arrays),
        to_exported_json(scores_df),
    )
    reloaded_df = json_files.read_json_export(
        spark, f"{tmp_path}/bills", bills_df.schema, arrays
    )
    assert_same_rows(reloaded_df, bills_df)


def test_model_scoring_compresses_exports_unless_disabled(
    spark, dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_files, "MAX_PLAIN_ROWS", 1)
    input_dir = dataset("identical").path

    jobs.model_scoring_job(spark, input_dir, f"{tmp_path}/packed", sizes=[])
    jobs.model_scoring_job(
        spark, input_dir, f"{tmp_path}/plain", sizes=[], compression="none"
    )

    for name in ("bills", "persons", "scores"):
        plain_rows = json_lines(tmp_path / "plain" / name)
        assert plain_rows
        assert_same_rows(
            read_compressed_records(tmp_path / "packed" / name, arrays=False),
            plain_rows,
        )
