"""Tests that permissive xlsx reads report everything they skip. All test files are synthetic."""

import pytest

from payrank.sources.xlsx_source import read_xlsx, register_xlsx
from tests.support.workbooks import make_typed_workbook


@pytest.fixture
def folder(tmp_path):
    bills = [["id", "Amount", "note"], [1, 9.5], [2, "much", "call back"], [2.5, "NA"]]
    partly_corrupt_sheets = {"Fine": [["id"], [4]], "Torn": [["id"], [b"<c><v>"]]}
    (tmp_path / "a.xlsx").write_bytes(
        make_typed_workbook({"Bills": bills, "Blank": []})
    )
    (tmp_path / "b.xlsx").write_bytes(make_typed_workbook(partly_corrupt_sheets))
    (tmp_path / "c.xlsx").write_bytes(b"plain text")
    return str(tmp_path)


def test_schema_mismatches_are_rescued_when_sheets_share_a_partition(spark, folder):
    read_options = {
        "mode": "PERMISSIVE",
        "ignoreCorruptFiles": True,
        "maxPartitions": 2,
    }
    schema = "id int, _rescued map<string, string>, amount double"

    df = read_xlsx(spark, folder, schema, sheet="*", **read_options)

    assert df.rdd.getNumPartitions() == 2
    assert sorted(map(tuple, df.collect()), key=repr) == [
        (1, None, 9.5),
        (2, {"Amount": "much", "note": "call back"}, None),
        (4, None, None),
        (None, {"id": "2.5"}, None),
    ]


def test_failures_layout_lists_skipped_sheets_with_reason(spark, folder):
    register_xlsx(spark)

    failures = sorted(
        spark.read.load(folder, "xlsx", layout="failures", sheet="*").collect()
    )

    assert [(file[-6:], sheet) for file, sheet, _ in failures] == [
        ("b.xlsx", "2"),
        ("c.xlsx", "*"),
    ]
    assert all(reason for *_, reason in failures)
