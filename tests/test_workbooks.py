"""Tests for ingesting persons from workbooks. All files, including corrupt ones, are synthetic."""

from datetime import datetime

import pytest

from payrank.plans.persons import (
    person_register_load,
    person_register_upsert,
    workbook_ingest,
)
from payrank.sources.tables import PERSON_RAW
from payrank.sources.xlsx import read_first_sheet_rows
from tests.support import datasets
from tests.support.comparing import assert_same_rows
from tests.support.datasets import person
from tests.support.workbooks import make_workbook, workbook_from_xml


def make_upload(file_id, content, day=1):
    return (file_id, "persons.xlsx", datetime(2023, 9, day), content)


def test_parses_every_cell_type_as_text():
    shared_strings_xml = """<si><t xml:space="preserve"> a &amp; b </t></si>
        <si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"""
    rows_xml = """
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="AB2" t="s"><v>1</v></c></row>
        <row r="3"><c r="A3"/><c r="B3" t="s"><v>2</v></c></row>
        <row><c><v>4210.0</v></c><c><v>1.50</v></c><c t="str"><f>A1</f><v>1.0</v></c>
            <c t="inlineStr"><is><t>line_x000D_break</t></is></c><c><v>0</v></c></row>"""
    assert list(
        read_first_sheet_rows(workbook_from_xml(rows_xml, shared_strings_xml))
    ) == [
        (2, {1: " a & b ", 28: "rich"}),
        (4, {1: "4210", 2: "1.50", 3: "1.0", 4: "line\rbreak", 5: "0"}),
    ]


def test_resolves_columns_by_name_and_quarantines_corrupt_files(spark, tmp_path):
    workbook = make_workbook(
        [
            [],
            ["Notes", "CITY", "NationalID", "city"],
            [None, "Vila", "1", "ignored"],
            [],
            ["only a note"],
            [None, "NA", " NA"],
        ]
    )
    contents = [
        workbook,
        None,
        workbook[:200],
        b"not a workbook",
        make_workbook([PERSON_RAW.columns]),
    ]
    uploads = [make_upload(*args) for args in enumerate(contents)]
    data = datasets.build(tmp_path, person_workbooks=uploads)

    for _ in range(2):
        persons_df = workbook_ingest(spark, data.path, f"{tmp_path}/out")

    assert persons_df.columns == ["id_arquivo", "sheet_row", *PERSON_RAW.columns]
    assert sorted(
        persons_df.select("sheet_row", "nationalid", "city", "state").collect()
    ) == [
        (3, "1", "Vila", None),
        (5, None, None, None),
        (6, " NA", None, None),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {row.id_arquivo: row.reason.split(":")[0] for row in quarantine} == {
        1: "no content",
        2: "unreadable",
        3: "unreadable",
    }
    report = sorted(spark.read.parquet(f"{tmp_path}/out/file_report").collect())
    assert [(row.person_rows, len(row.missing_columns)) for row in report] == [
        (3, 10),
        (0, 0),
    ]


@pytest.mark.datasets("sf0.01", "awkward")
def test_register_round_trips_through_workbook_directory(spark, data, tmp_path):
    rows = [list(row.values()) for row in data.rows("person_raw")]
    input_dir = tmp_path / "person_workbooks"
    input_dir.mkdir()
    for part in range(3):
        (input_dir / f"{part}.xlsx").write_bytes(
            make_workbook([PERSON_RAW.columns, *rows[part::3]])
        )

    persons_df = workbook_ingest(spark, str(tmp_path))

    expected = data.query("SELECT nullif(nullif(COLUMNS(*), ''), 'NA') FROM person_raw")
    assert_same_rows(persons_df.select(PERSON_RAW.columns), expected)


def test_ingests_all_files_from_both_directory_and_upload_table(spark, tmp_path):
    def make_person_workbook(document):
        return make_workbook([PERSON_RAW.columns, person(document)])

    data = datasets.build(
        tmp_path, person_workbooks=[make_upload(1, make_person_workbook("table"))]
    )
    files = {
        "one.xlsx": make_person_workbook("one"),
        "TWO é.XLSX": make_person_workbook("two"),
        "a.txt": b"a",
        "no ne.xlsx": b"",
    }
    (tmp_path / "person_workbooks").mkdir()
    for name, content in files.items():
        (tmp_path / "person_workbooks" / name).write_bytes(content)

    persons = workbook_ingest(spark, data.path, f"{tmp_path}/out").collect()

    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert sorted(row.nationalid for row in persons) == ["one", "table", "two"]
    assert sorted(row.reason.split(":")[0] for row in quarantine) == [
        "no content",
        "unreadable",
    ]


def test_splits_raw_rows_into_register_and_quarantine(spark, data, tmp_path):
    person_register_load(spark, data.path, str(tmp_path))

    outcomes = {
        row["fiscaldocument"]: row["outcome"]
        for row in data.rows("person_register_load")
    }
    persons = data.by_document("person_normalize")
    accepted = [
        persons[key] for key, outcome in outcomes.items() if outcome == "accepted"
    ]
    rows_with_outcome = [
        row | {"outcome": outcomes[row["nationalid"]]}
        for row in data.rows("person_raw")
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/register"), accepted)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [row for row in rows_with_outcome if row["outcome"] != "accepted"],
    )


@pytest.mark.parametrize(
    "deliveries", [["abc", "abc"], ["a", "b", "c"], ["c", "b", "a"]]
)
def test_latest_upload_wins_regardless_of_upsert_order(spark, tmp_path, deliveries):
    def make_email_workbook(*persons):
        return make_workbook([["NationalID", "EmailAddress"], *persons])

    uploads = {
        "a": make_upload(
            9,
            make_email_workbook(
                ["stored", "old"], ["new", "old"], ["conflict", "only"]
            ),
            day=1,
        ),
        "b": make_upload(
            1,
            make_email_workbook(
                ["stored", "smaller id"], ["new", "first"], ["new", "last"]
            ),
            day=2,
        ),
        "c": make_upload(
            2,
            make_email_workbook(["stored", None], [" ", "no key"], [None, "no key"]),
            day=2,
        ),
    }
    raw_rows = [
        *map(person, ["kept", "kept", "stored", "conflict"]),
        person("conflict", "Zé"),
    ]
    for index, delivery in enumerate(deliveries):
        files = [uploads[name] for name in delivery]
        data = datasets.build(
            tmp_path / str(index), person_raw=raw_rows, person_workbooks=files
        )
        register_df = person_register_upsert(spark, data.path, f"{tmp_path}/out")

    result_df = register_df.select("fiscaldocument", "nm_email", "id_arquivo", "action")
    assert sorted(result_df.collect()) == [
        ("conflict", "only", 9, "inserted"),
        ("kept", "Ana@example.com", None, "kept"),
        ("new", "last", 1, "inserted"),
        ("stored", None, 2, "replaced"),
    ]
