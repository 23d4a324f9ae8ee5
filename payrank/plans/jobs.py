"""End-to-end jobs, from raw inputs to exported files. A rerun overwrites its outputs.

Exports are JSON Lines, or one JSON array per file if `json_arrays` is set. If `workbooks` is set,
the person register is read from the uploaded workbooks and unreadable files go to `quarantine`.

The scoring jobs use gzip when they export more than a million bills. Set `compression` to `none`
or any Spark codec to override this.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payrank.conventions import (
    CANDIDATE_CLUSTER_COUNTS,
    DEFAULT_RUN_DATE,
    DEFAULT_SAMPLE_FRACTION,
    DEFAULT_SEED,
    DOCUMENT_COLUMN,
)
from payrank.operators.features import select_feature_vectors, require_unique_key
from payrank.operators.indicators import (
    POINT_COLUMNS,
    filter_registered,
    compute_indicators,
)
from payrank.operators.joins import join_lookup, salted_semi_join
from payrank.operators.persons import (
    union_persons,
    normalize_persons,
    normalize_persons_wide,
)
from payrank.operators.reports import lookup_customer_records
from payrank.operators.sampling import sample_exact
from payrank.operators.scoring import add_score, score_customers
from payrank.operators.synthetic import synthesize_bills, synthesize_financial_health
from payrank.operators.tiers import add_tiers, build_score_card
from payrank.operators.validity.candidates import compare_methods
from payrank.plans.inputs import read_raw_register
from payrank.sources.json_files import (
    choose_compression,
    write_json_arrays,
    write_json_lines,
)
from payrank.sources.tables import (
    BILLS,
    EXTRACT_REQUESTS,
    FINANCIAL_HEALTH,
    MANUAL_CUSTOMERS,
    PERSON_RAW,
    publish,
)
from payrank.workspace import materialize, resolve_output_folder, run_concurrently

NUMBERED_TIERS = (1, 2, 3)
AUTO_COMPRESSION = "auto"


def tier_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    json_arrays: bool = False,
    compression: str = AUTO_COMPRESSION,
) -> DataFrame:
    """Read the person workbooks, then score and assign tiers to the persons who have bills.

    Exports `persons`, their `bills` and their `scores` as JSON, and writes unreadable workbooks
    to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir, "tier_scoring_job")
    bills = BILLS.read_checked(spark, data_dir)
    persons = normalize_persons_wide(
        read_raw_register(spark, data_dir, folder, workbooks=True), run_date
    )
    scored, bills = score_with_bills(bills, persons)
    scores = build_score_card(scored)
    _export_tables(
        folder, json_arrays, compression, bills=bills, persons=persons, scores=scores
    )
    return scores


def model_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    json_arrays: bool = False,
    workbooks: bool = False,
    compression: str = AUTO_COMPRESSION,
) -> DataFrame:
    """Score registered and manual customers, evaluate clusterings, and assign numbered tiers.

    Exports `persons`, their `bills` and their `scores` as JSON, and writes the metrics for every
    clustering method and cluster count to `validation`.
    """
    folder = resolve_output_folder(spark, output_dir, "model_scoring_job")
    bills = BILLS.read_checked(spark, data_dir)
    raw_persons = read_raw_register(spark, data_dir, folder, workbooks)
    persons = _with_manual_customers(raw_persons, data_dir, run_date)
    scored, bills = score_with_bills(bills, persons)
    vectors = select_feature_vectors(scored)
    require_unique_key(vectors)

    def evaluate_clusterings() -> None:
        metrics = compare_methods(vectors, sizes=sizes, seed=seed).measures_table()
        publish(metrics.coalesce(1), f"{folder}/validation")

    def assign_tiers_and_export() -> DataFrame:
        tiered = add_tiers(scored, NUMBERED_TIERS)
        _export_tables(
            folder,
            json_arrays,
            compression,
            bills=bills,
            persons=persons,
            scores=tiered,
        )
        return tiered

    scores, _ = run_concurrently(spark, assign_tiers_and_export, evaluate_clusterings)
    return scores


def customer_extract_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbooks: bool = False,
) -> DataFrame:
    """Look up the full customer record, including contact details and score, for each request.

    Exports the `records` and the `financial_health` table as JSON arrays.
    """
    folder = resolve_output_folder(spark, output_dir, "customer_extract_job")
    requests = EXTRACT_REQUESTS.read(spark, data_dir)
    financial_health = FINANCIAL_HEALTH.read(spark, data_dir)
    raw_persons = read_raw_register(spark, data_dir, folder, workbooks)
    persons = _with_manual_customers(raw_persons, data_dir, DEFAULT_RUN_DATE)
    scores = build_score_card(
        score_customers(BILLS.read_checked(spark, data_dir), persons)
    )
    records = lookup_customer_records(requests, persons, financial_health, scores)
    run_concurrently(
        spark,
        lambda: write_json_arrays(records.drop("id_pedido"), f"{folder}/records"),
        lambda: write_json_arrays(financial_health, f"{folder}/financial_health"),
    )
    return records


def sampled_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    share: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
    json_arrays: bool = False,
    workbooks: bool = False,
    compression: str = AUTO_COMPRESSION,
) -> DataFrame:
    """Score a seeded sample of the register, scaling the scores within the sample.

    Exports the sampled `persons`, their `bills` and their `scores` as JSON.
    """
    folder = resolve_output_folder(spark, output_dir, "sampled_scoring_job")
    bills = BILLS.read_checked(spark, data_dir)
    raw_persons = read_raw_register(spark, data_dir, folder, workbooks).select(
        PERSON_RAW.columns
    )
    persons = normalize_persons(sample_exact(raw_persons, share, seed), run_date)
    scores, bills = score_with_bills(bills, persons)
    _export_tables(
        folder, json_arrays, compression, bills=bills, persons=persons, scores=scores
    )
    return join_lookup(persons, scores.drop(*POINT_COLUMNS), DOCUMENT_COLUMN)


def synthetic_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    seed: int = DEFAULT_SEED,
    json_arrays: bool = False,
    workbooks: bool = False,
    compression: str = AUTO_COMPRESSION,
) -> DataFrame:
    """Run the scoring pipeline on synthetic bills, using only the person register as input.

    Exports `persons`, the synthetic `bills` and `financial_health`, and the `scores` as JSON.
    """
    folder = resolve_output_folder(spark, output_dir, "synthetic_scoring_job")
    persons = normalize_persons_wide(
        read_raw_register(spark, data_dir, folder, workbooks), run_date
    )
    bills = synthesize_bills(persons, run_date, seed)
    scores = build_score_card(add_score(compute_indicators(bills)))
    financial_health = synthesize_financial_health(persons, seed)
    tables = {
        "bills": bills,
        "persons": persons,
        "scores": scores,
        "financial_health": financial_health,
    }
    _export_tables(folder, json_arrays, compression, **tables)
    return scores


def workbook_rehearsal_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    share: float = 1.0,
    seed: int = DEFAULT_SEED,
    json_arrays: bool = False,
    compression: str = AUTO_COMPRESSION,
) -> DataFrame:
    """Run the scoring pipeline on a seeded sample of persons, using only workbooks as input.

    Exports the `persons`, their synthetic `bills` and their `scores` as JSON, and writes
    unreadable workbooks to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir, "workbook_rehearsal_job")
    raw_persons = read_raw_register(spark, data_dir, folder, workbooks=True).select(
        PERSON_RAW.columns
    )
    persons = normalize_persons_wide(
        raw_persons if share == 1 else sample_exact(raw_persons, share, seed), run_date
    )
    bills = synthesize_bills(persons, run_date, seed)
    scores = build_score_card(add_score(compute_indicators(bills)))
    _export_tables(
        folder, json_arrays, compression, bills=bills, persons=persons, scores=scores
    )
    return scores


def score_with_bills(
    bills: DataFrame, persons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Score the persons who have bills, and return the scores and those persons' bills."""
    indicators = materialize(compute_indicators(bills))
    scores = add_score(filter_registered(indicators, persons))
    bill_counts = indicators.select(DOCUMENT_COLUMN, "num_transacoes")
    return scores, salted_semi_join(bills, scores, DOCUMENT_COLUMN, bill_counts)


def _with_manual_customers(
    raw_persons: DataFrame, data_dir: str, run_date: date
) -> DataFrame:
    manual_customers = MANUAL_CUSTOMERS.read(raw_persons.sparkSession, data_dir)
    return union_persons(normalize_persons(raw_persons, run_date), manual_customers)


def _export_tables(
    folder: str, json_arrays: bool, compression: str, **tables: DataFrame
) -> None:
    if compression == AUTO_COMPRESSION:
        bill_count = (
            tables["scores"].selectExpr("ifnull(sum(num_transacoes), 0)").first()[0]
        )
        compression = choose_compression(bill_count)
    write_json = write_json_arrays if json_arrays else write_json_lines
    write_tasks = [
        partial(write_json, tables[name], f"{folder}/{name}", compression)
        for name in tables
    ]
    run_concurrently(tables["scores"].sparkSession, *write_tasks)
