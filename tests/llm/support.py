"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb

from payrank.operators.small_tables import create_literal_table

DOCUMENT_COLUMNS = "doc_id bigint, text string, source string"

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """row kept kept_1 score passages secrets size rate copies taken target ticket weight
    n_words n_hit items spans contaminated n_shingles component_id digest shingles position rank
    version removed shard offset start n_tokens count fold is_toxic toxic source_key""".split()


def random_text(seed, num_words, vocabulary=2_000):
    """Generate random words with a skewed distribution: a few are very common, most are rare."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    """Return the text with random words replaced or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [f"x{rng.randrange(5)}"]])
    return " ".join(words)


def edge_case_rows():
    """Return rows with nulls, blanks, Unicode, a very long text, a duplicate row and a duplicate ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "Ünïcödé 😀 日本語 text, ÜNÏ İ ſ K"),
        (9005, random_text("long", 150_000)),
        (9006, random_text("twice", 40)),
        (9006, random_text("twice", 40)),
        (9007, random_text("one version", 30)),
        (9007, random_text("another version", 35)),
        (None, random_text("nameless", 25)),
        (None, None),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (id, text[, source]) rows and add all the conflicting columns."""
    df = create_literal_table(
        spark, [(*row, None)[:3] for row in rows], DOCUMENT_COLUMNS
    )
    conflicting_exprs = (
        f"'junk' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "with.dot"]
    )
    return df.selectExpr("*", *conflicting_exprs).repartition(partitions)


def collect_tuples(df, *columns):
    """Collect the given columns (default: all) as sorted plain tuples, including nested rows."""

    def to_builtin(value):
        if isinstance(value, (tuple, list)):
            return (tuple if isinstance(value, tuple) else list)(map(to_builtin, value))
        return value

    return sort_rows(map(to_builtin, df.select(*columns or "*").collect()))


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query on the documents in `data_dir`, sorting rows as `collect_tuples` does."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return sort_rows(connection.execute(query).fetchall())


def sort_rows(rows):
    return sorted(rows, key=repr)


def ascii_lower(text):
    return (text or "").encode().lower().decode()
