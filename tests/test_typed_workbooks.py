"""Tests for typed I/O on arbitrary workbooks. All files, including corrupt ones, are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from payrank.errors import InputError
from payrank.operators.small_tables import create_literal_table
from payrank.plans.discounts import suggested_discount
from payrank.plans.persons import workbook_ingest, workbook_typed_read
from payrank.sources.tables import BILLS, DISCOUNT_RULES, PERSON_RAW
from payrank.sources.typed_workbooks import TypedWorkbooks
from payrank.sources.xlsx_source import read_xlsx, register_xlsx, stream_xlsx
from payrank.streaming.arrivals import run_available_now
from payrank.streaming.bills import stream_customer_summary
from tests.support import datasets
from tests.support.comparing import assert_same_rows
from tests.support.workbooks import make_typed_workbook

MIXED_TYPE_ROWS = [
    [],
    [None, "amount", "open", "code", "Amount", None, "NA", 2024, "un`used.1"],
    [None, 1.5, True, "007", 1, "stray", "NA"],
    [],
    [None, "NA", False, 8.0, True, None, 3],
    [None, "#DIV/0!", None, "", "x"],
]
TABS = {"Mixed": MIXED_TYPE_ROWS, "Blank": [], "Other": [["code"], [7], [1e21]]}


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


@pytest.fixture
def uploads(tmp_path):
    partially_corrupt_workbook = make_typed_workbook(
        {"Fine": [["a"], [1]], "Torn": [["a"], [b"<c><v>"]]}
    )
    contents = [
        make_typed_workbook(TABS),
        None,
        b"plain text",
        partially_corrupt_workbook,
    ]
    rows = [
        (file_id, "any.xlsx", datetime(2023, 9, 1), content)
        for file_id, content in enumerate(contents)
    ]
    return datasets.build(tmp_path / "tables", person_workbooks=rows)


def test_infers_column_types_per_sheet(spark, uploads, tmp_path):
    for _ in range(2):
        cells_df = workbook_typed_read(spark, uploads.path, f"{tmp_path}/out")

    assert collect_sorted_rows(cells_df) == [
        (0, 1, "Mixed", 3, 2, "amount", "double", 1.5, None, None),
        (0, 1, "Mixed", 3, 3, "open", "boolean", None, True, None),
        (0, 1, "Mixed", 3, 4, "code", "string", None, None, "007"),
        (0, 1, "Mixed", 3, 5, "Amount", "string", None, None, "1"),
        (0, 1, "Mixed", 3, 6, None, "string", None, None, "stray"),
        (0, 1, "Mixed", 5, 3, "open", "boolean", None, False, None),
        (0, 1, "Mixed", 5, 4, "code", "string", None, None, "8"),
        (0, 1, "Mixed", 5, 5, "Amount", "string", None, None, "1"),
        (0, 1, "Mixed", 5, 7, "NA", "double", 3.0, None, None),
        (0, 1, "Mixed", 6, 5, "Amount", "string", None, None, "x"),
        (0, 3, "Other", 2, 1, "code", "double", 7.0, None, None),
        (0, 3, "Other", 3, 1, "code", "double", 1e21, None, None),
    ]
    workbooks = TypedWorkbooks.load(spark, f"{tmp_path}/out")
    reasons = {
        file_id: reason.split(":")[0]
        for file_id, _, reason in workbooks.quarantine.collect()
    }
    assert reasons == {1: "no content", 2: "unreadable", 3: "unreadable"}

    sheet_df = workbooks.sheet(0, "Mixed")
    assert sheet_df.dtypes == [
        *[
            ("_row", "int"),
            ("amount", "double"),
            ("open", "boolean"),
            ("code", "string"),
        ],
        *[
            ("Amount_5", "string"),
            ("column_6", "string"),
            ("NA", "double"),
            ("2024", "string"),
        ],
        ("un`used.1", "string"),
    ]
    assert collect_sorted_rows(sheet_df) == [
        (3, 1.5, True, "007", "1", "stray", None, None, None),
        (5, None, False, "8", "1", None, 3.0, None, None),
        (6, None, None, None, "x", None, None, None, None),
    ]
    with pytest.raises(InputError, match="no sheet 2"):
        workbooks.sheet(0, 2)


def test_typed_cells_and_xlsx_source_match_ingested_persons(spark, dataset, tmp_path):
    data = dataset("sf0.01")
    for upload in data.rows("person_workbooks"):
        (tmp_path / f"{upload['id_arquivo']}.xlsx").write_bytes(
            upload["conteudo"] or b""
        )
    persons_df = workbook_ingest(spark, data.path)

    schema = f"_file string, _row int, {PERSON_RAW.ddl}"
    source_df = read_xlsx(spark, str(tmp_path), schema, ignoreCorruptFiles=True)
    cells_df = workbook_typed_read(spark, data.path)

    lineage_exprs = (
        "bigint(regexp_extract(_file, '([0-9]+).xlsx$')) AS id_arquivo",
        "_row AS sheet_row",
    )
    assert_same_rows(
        source_df.selectExpr(*lineage_exprs, *PERSON_RAW.columns), persons_df
    )
    cities_df = cells_df.filter("sheet_number = 1 AND lower(column_name) = 'city'")
    expected = collect_sorted_rows(
        persons_df.dropna(subset="city"), "id_arquivo", "sheet_row", "city"
    )
    assert (
        expected
        and collect_sorted_rows(cities_df, "id_arquivo", "sheet_row", "text_value")
        == expected
    )


def test_source_infers_schema_and_creates_one_partition_per_sheet(spark, tmp_path):
    input_dir = tmp_path / "up loads %20é"
    (input_dir / "later").mkdir(parents=True)
    (input_dir / "a #1.xlsx").write_bytes(make_typed_workbook(TABS))
    (input_dir / "later/b.xlsx").write_bytes(
        make_typed_workbook({"Other": [["new", "CODE"], [True, "x"]]})
    )
    (input_dir / "~$a.xlsx").write_bytes(b"the lock of an editor")
    register_xlsx(spark)

    first_sheet_df = spark.read.format("xlsx").load(f"{input_dir}/a #1.xlsx")
    merged_df = read_xlsx(spark, str(input_dir), sheet="Other")
    all_sheets_df = read_xlsx(
        spark, str(input_dir), "_sheet string, code string", sheet="*"
    )

    assert first_sheet_df.dtypes[:3] == [
        ("amount", "double"),
        ("open", "boolean"),
        ("code", "string"),
    ]
    assert collect_sorted_rows(first_sheet_df, "amount", "open") == [
        (1.5, True),
        (None, False),
        (None, None),
    ]
    assert merged_df.dtypes == [("code", "string"), ("new", "boolean")]
    assert collect_sorted_rows(merged_df) == [("1e+21", None), ("7", None), ("x", True)]
    assert all_sheets_df.rdd.getNumPartitions() == 4 and all_sheets_df.count() == 6
    sampled_df = spark.read.load(str(input_dir), "xlsx", sheet="Other", samplingFiles=1)
    with pytest.raises(
        Exception, match="column code of sheet Other in .*b.xlsx is no double"
    ):
        sampled_df.collect()
    with pytest.raises(Exception, match="b.xlsx: no sheet 3"):
        read_xlsx(spark, str(input_dir), "code double", sheet=3).collect()


def test_casts_spreadsheet_bills_to_declared_schema(spark, tmp_path):
    rows = [
        BILLS.columns,
        [1, "a", 45_170, 19.99, "PAGO"],
        [2.5, "b", "2023-09-02", "much", None],
    ]
    (tmp_path / "bills.xlsx").write_bytes(make_typed_workbook({"Bills": rows}))
    precise_ddl = (
        "id_transacao int, dt_transacao timestamp_ntz, num_valor_cobranca decimal(6, 2)"
    )

    bills_df = read_xlsx(spark, str(tmp_path), BILLS.ddl, mode="PERMISSIVE")
    precise_df = read_xlsx(spark, str(tmp_path), precise_ddl, mode="PERMISSIVE")

    assert collect_sorted_rows(bills_df) == [
        ("1", "a", date(2023, 9, 1), 19.99, "PAGO"),
        ("2.5", "b", date(2023, 9, 2), None, None),
    ]
    assert collect_sorted_rows(precise_df) == [
        (1, datetime(2023, 9, 1), Decimal("19.99")),
        (None, datetime(2023, 9, 2), None),
    ]


def test_write_read_round_trip_preserves_data(spark, tmp_path):
    ddl = "text string, whole bigint, part double, flag boolean, day date, moment timestamp_ntz"
    texts = [" <&> ", "a\r\nb\x01\uffff", "_x000D_", "😀", "007"]
    timestamp = datetime(2023, 9, 30, 23, 59, 59, 999_000)
    rows = [
        (text, 2**62 + 1, 0.1 + 0.2, True, date(1970, 1, 1), timestamp)
        for text in texts
    ]
    df = create_literal_table(
        spark, [*rows, (None, None, -1e-300, False, None, None)], ddl
    )
    register_xlsx(spark)

    df.coalesce(1).write.save(str(tmp_path), "xlsx", "append", maxRecordsPerFile=4)

    assert len(list(tmp_path.glob("*.xlsx"))) == 2
    assert collect_sorted_rows(
        spark.read.load(str(tmp_path), "xlsx", ddl)
    ) == collect_sorted_rows(df)
    failing_df = spark.range(8).selectExpr("1 / (7 - id) AS part")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        failing_df.write.save(str(tmp_path), "xlsx", "append")
    with pytest.raises(Exception, match="deletes no files"):
        df.write.save(str(tmp_path), "xlsx", "overwrite")
    assert spark.read.load(str(tmp_path), "xlsx", ddl).count() == 6


def test_stream_reads_each_sheet_of_new_workbooks_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "up loads %20é"
    output_dir = str(tmp_path / "out")
    (input_dir / "later").mkdir(parents=True)
    (input_dir / "~$a.xlsx").write_bytes(b"the lock of an editor")
    sheets_by_file = {
        "a #1.xlsx": TABS,
        "later/b.xlsx": {"Other": [["new", "CODE"], [True, "x"]]},
    }
    ddl = "_sheet string, _row int, code string"
    counts = []

    for name, sheets in sheets_by_file.items():
        (input_dir / name).write_bytes(make_typed_workbook(sheets))
        stream_df = stream_xlsx(spark, str(input_dir), ddl, sheet="*")
        run_available_now(
            stream_df.writeStream.format("parquet").option("path", output_dir),
            str(tmp_path),
        )
        counts.append(spark.read.parquet(output_dir).count())

    batch_df = read_xlsx(spark, str(input_dir), ddl, sheet="*")
    assert counts == [5, 6] and collect_sorted_rows(
        spark.read.parquet(output_dir)
    ) == collect_sorted_rows(batch_df)


@pytest.mark.parametrize("deliveries", [["first.xlsx", "second.xlsx"], [""]])
def test_streaming_jobs_ingest_bills_from_spreadsheets(spark, tmp_path, deliveries):
    data = datasets.two_kinds(tmp_path / "parquet")
    source_bills = data.rows(BILLS.name)
    bills = [[str(bill[column]) for column in BILLS.columns] for bill in source_bills]

    for index, name in enumerate(deliveries):
        file = tmp_path / f"{BILLS.name}.xlsx" / name
        file.parent.mkdir(exist_ok=True)
        file_bills = bills[index :: len(deliveries)]
        file.write_bytes(make_typed_workbook({"Bills": [BILLS.columns, *file_bills]}))
        summary_df = stream_customer_summary(
            spark, str(tmp_path), f"{tmp_path}/out", batches=1
        )

    assert_same_rows(summary_df, data.expected("stream_customer_summary"))


def test_empty_directory_returns_no_rows_and_requires_schema(spark, tmp_path):
    assert read_xlsx(spark, str(tmp_path), "a string").isEmpty()
    with pytest.raises(InputError, match="give a schema"):
        read_xlsx(spark, str(tmp_path))
