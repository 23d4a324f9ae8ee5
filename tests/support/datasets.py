"""Builders for input datasets. All persons, documents and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from payrank.sources import tables
from payrank.statements import build_statement
from tests.support.workbooks import make_workbook

PAID = "PAGO"
UNPAID = "NÃO PAGO"
UNPAID_DECOMPOSED = "NA\u0303O PAGO"
NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_BIRTH_DATES = [
    None,
    "2/30/1990",
    "1/1/2031",
    "1984-07-19",
    "01/05/1990 10:00",
]
EDGE_CASE_DATES = [
    None,
    date(1970, 1, 1),
    date(2009, 6, 1),
    date(2023, 10, 1),
    date(2022, 9, 30),
]

TABLES = {
    table.name: table
    for table in (
        tables.PERSON_RAW,
        tables.PERSON_WORKBOOKS,
        tables.MANUAL_CUSTOMERS,
        tables.DELIVERED_BILLS,
        tables.BILL_CHANGES,
        tables.FINANCIAL_HEALTH,
        tables.EXTRACT_REQUESTS,
        tables.DISCOUNT_OVERRIDES,
        tables.DISCOUNT_RULES,
        tables.SEGMENT_PROFILES,
        tables.INDICATOR_SPECS,
    )
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

CONFIG_TABLE_ROWS = {
    "segment_profiles": [
        (7, "veteran", "OURO", 0.8, 0.7, 0.5, 0.9, 0.9),
        (2, "newcomer", "PRATA", 0.0, 0.0, 0.0, 1.0, 1.0),
        (9, "newcomer's twin", "BRONZE", 0.0, 0.0, 0.0, 1.0, 1.0),
        (3, "regular", "PRATA", 0.3, 0.3, 0.2, 0.9, 0.9),
        (4, "debtor", "BRONZE", 0.6, 0.3, 0.2, 0.4, 0.5),
        (5, "nobody", "OURO", 9.0, 9.0, 9.0, 9.0, 9.0),
    ],
    "discount_rules": [
        (5, "PRATA", 0.0, 0.6, 0.1),
        (1, "PRATA", 0.3, 0.4, 0.2),
        (3, "OURO", 0.5, 1.0, 0.3),
        (2, "OURO", 1.0, 1.0, 0.45),
        (4, "BRONZE", 0.1, 0.5, 0.05),
    ],
    "indicator_specs": [
        ("lifetime value", "sum", PAID, None, True),
        ("it's `odd`.name", "span", None, None, True),
        ("mean ticket", "mean", None, 2000, True),
        ("unpaid lately", "count", UNPAID_DECOMPOSED, 730, False),
        ("days since paying", "recency", PAID, None, False),
        ("never matches", "count", "CONTESTADO", None, False),
        ("no days", "sum", "", 0, True),
        ("unknown measure", "median", None, None, True),
    ],
}


class Dataset:
    """A directory of Parquet input tables, each also exposed as a DuckDB view."""

    def __init__(self, path):
        self.path = str(path)
        self.database = duckdb.connect()
        for name in TABLES:
            table_path = Path(path, f"{name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            self.database.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")

    def query(self, sql):
        return self.database.sql(sql).to_arrow_table()

    def expected(self, name):
        return self.query(build_statement(name))

    def rows(self, name):
        """Return the named input table or expected result as a list of dictionaries."""
        result = self.query(f"FROM {name}") if name in TABLES else self.expected(name)
        return result.to_pylist()

    def by_document(self, name):
        return {row["fiscaldocument"]: row for row in self.rows(name)}

    def scores_among(self, documents):
        """Return the expected score table if exactly these documents were registered."""
        registry = pa.table({"nationalid": pa.array(list(documents), pa.string())})
        self.database.register("other_register", registry)
        return self.query(
            build_statement("customer_score").replace("person_raw", "other_register")
        )

    @cached_property
    def documents(self):
        return sorted(self.by_document("feature_matrix"))

    @cached_property
    def points(self):
        """Customer feature vectors, aligned with `documents`."""
        return self.column("feature_matrix", "features").reshape(-1, 5)

    def column(self, name, column):
        """Return a column of an expected result as an array aligned with `documents`."""
        rows = self.by_document(name)
        return np.array([rows[document][column] for document in self.documents])


def write_table(path, name, rows):
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLES[name].types.items()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def build(folder, **contents):
    """Write a dataset with the given rows, default config tables and all other tables empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in TABLES:
        write_table(
            Path(folder, f"{name}.parquet"),
            name,
            (CONFIG_TABLE_ROWS | contents).get(name, []),
        )
    return Dataset(folder)


def person(
    document,
    name="Ana",
    gender="female",
    birthday="1/5/1990",
    state="AA",
    street="Rua 1",
):
    address = (street, "Vila", state, "00000-000")
    return (
        document,
        name,
        "B",
        "Teste",
        gender,
        birthday,
        *address,
        f"{name}@example.com",
        "000",
    )


def make_bill(
    bill_id, document, amount=100.0, status=PAID, day=date(2020, 1, 1), recorded_at=None
):
    return (
        str(bill_id),
        document,
        day,
        amount,
        status,
        recorded_at or datetime(2020, 1, 2),
    )


def make_change_event(change_id, state, minute, deleted=False):
    """Build a CDC event whose after-image is `state`, a row from `make_bill`."""
    return (
        change_id,
        *state[:5],
        deleted,
        datetime(2023, 10, 1) + timedelta(minutes=minute),
    )


def make_portfolio(folder, histories, **contents):
    """Build a dataset of registered customers from each document's (amount, status) bills."""
    entries = [
        (document, *entry)
        for document, history in histories.items()
        for entry in history
    ]
    bills = [make_bill(bill_id, *entry) for bill_id, entry in enumerate(entries)]
    persons = [person(document) for document in histories]
    return build(
        folder, **{"person_raw": persons, "billing_transactions": bills} | contents
    )


def awkward(folder):
    """Build a small dataset with dirty data, a hot key and many identical customers."""
    rng = random.Random(7)
    varied_docs = [f"{i:03}" for i in range(70)] + [
        "",
        " ",
        "001 ",
        "é",
        "ｚ",
        "😀",
        "a'b",
    ]
    identical_customer_docs = [f"twin {i}" for i in range(35)]
    documents = varied_docs + identical_customer_docs

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    def random_person(document):
        birthday = (
            f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(1940, 2005)}"
        )
        return person(
            document,
            name=maybe_edge_case("Ana", None, "José", "", "Zé"),
            gender=maybe_edge_case(rng.choice(["male", "female"]), None, "Male", ""),
            birthday=maybe_edge_case(birthday, *EDGE_CASE_BIRTH_DATES),
            state=maybe_edge_case(
                rng.choice(["AA", "AA", "BB", "CC"]), None, "aa", "zz", "", "NA"
            ),
            street=maybe_edge_case("Rua 1", None, 'Rua "2"\\\n😀\u2028' * 40),
        )

    def random_bill(bill_id, document):
        day = date(rng.randint(2010, 2023), rng.randint(1, 9), 1)
        amount = round(rng.uniform(100, 600), 2)
        return make_bill(
            bill_id,
            document,
            maybe_edge_case(
                amount,
                None,
                NAN,
                INFINITY,
                -INFINITY,
                -250.0,
                0.0,
                0.125,
                -0.375,
                0.03125,
            ),
            maybe_edge_case(
                rng.choice([PAID, PAID, UNPAID]),
                None,
                UNPAID_DECOMPOSED,
                "pago",
                " ",
                "",
            ),
            maybe_edge_case(day, *EDGE_CASE_DATES),
            datetime(day.year, day.month, 1)
            + timedelta(days=maybe_edge_case(2, 31, 400)),
        )

    persons = [
        random_person(doc)
        for doc in documents + varied_docs[::4] + [None, None, "no bills"]
    ]
    bill_owners = [
        doc for doc in varied_docs + [None, "manual"] for _ in range(rng.randint(1, 25))
    ]
    bills = [
        random_bill(*entry) for entry in enumerate(bill_owners + ["wholesale"] * 500)
    ]
    bills += [make_bill(f"0{i}", doc) for i, doc in enumerate(identical_customer_docs)]
    changed_ids = range(0, len(bills) + 200, 7)
    changes = [
        make_change_event(
            change_id,
            random_bill(
                rng.choice(changed_ids), maybe_edge_case(rng.choice(varied_docs), None)
            ),
            minute=rng.randrange(6),
            deleted=maybe_edge_case(False, True),
        )
        for change_id in range(500)
    ]
    changes.append(
        make_change_event(500, make_bill("00", None), minute=1, deleted=True)
    )
    changes.append(make_change_event(501, make_bill("x", "no bills"), minute=1))
    rng.shuffle(bills)

    header = [column.title() for column in tables.PERSON_RAW.columns]
    workbooks = [
        make_workbook(
            [header, *map(random_person, rng.choices(documents + ["new", None], k=25))]
        )
        for _ in range(5)
    ]
    contents = [
        *workbooks,
        workbooks[0],
        None,
        workbooks[1][:300],
        b"plain text",
        make_workbook([header]),
    ]
    return build(
        folder,
        person_raw=persons + persons[:9] + persons[1:2] * 60,
        person_workbooks=[
            (i, "persons.xlsx", datetime(2023, 9, 9 - i // 2), content)
            for i, content in enumerate(contents)
        ],
        manual_customers=[
            (key, "Firma", None, "", None) for key in ("manual", "001", "001", None)
        ],
        billing_transactions=bills + bills[::30],
        billing_updates=changes + changes[::9],
        financial_health=[
            (
                document,
                maybe_edge_case(round(rng.uniform(800, 8000), 2), None, NAN, INFINITY),
                maybe_edge_case(rng.randint(50, 1000), None, -30),
                maybe_edge_case(
                    rng.choice(["SIM", "NÃO", "NÃO"]), None, "sim", "na\u0303o"
                ),
            )
            for document in documents[5:] + ["wholesale"]
        ],
        extract_requests=[
            (request_id, document, datetime(2023, 10, 1))
            for request_id, document in enumerate(
                varied_docs[:20] * 2 + ["wholesale", "manual", None] * 9
            )
        ],
        discount_overrides=[
            (
                override_id,
                rng.choice(varied_docs),
                rng.choice([0.1, 0.25, 0.0, 1.0, None, 15.0, -0.1, NAN]),
                datetime(2023, 10, rng.randint(1, 2)),
            )
            for override_id in range(90)
        ],
    )


def identical(folder):
    """Build a dataset of three customers with identical billing histories."""
    return make_portfolio(folder, dict.fromkeys("abc", [(100.0, PAID), (50.0, UNPAID)]))


def two_kinds(folder):
    """Build a dataset of four customers, three of whom share the same feature vector."""
    histories = dict.fromkeys("abc", [(100.0, PAID)])
    return make_portfolio(
        folder, histories | {"d": [(70.0, PAID), (80.0, PAID), (50.0, UNPAID)]}
    )


def stretched(folder):
    """Build a dataset where one registered outlier compresses everyone else's scaled features."""
    rng = random.Random(11)

    def random_history(num_bills):
        statuses = rng.choices([PAID, PAID, UNPAID], k=num_bills)
        return [(round(rng.uniform(100, 600), 2), status) for status in statuses]

    histories = {f"{i:03}": random_history(rng.randint(1, 12)) for i in range(150)}
    return make_portfolio(
        folder,
        histories | {"giant": random_history(3000) + [(1e12, PAID), (9e11, UNPAID)]},
    )
