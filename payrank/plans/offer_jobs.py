"""End-to-end jobs that produce settlement offers. A rerun overwrites its outputs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payrank.conventions import (
    CANDIDATE_CLUSTER_COUNTS,
    DEFAULT_RUN_DATE,
    DEFAULT_SEED,
    DOCUMENT_COLUMN,
)
from payrank.ml.segmentation import SegmentationSelector, SegmentationModel
from payrank.operators.custom_indicators import (
    compute_custom_indicators,
    read_custom_indicators,
    sum_available_points,
)
from payrank.operators.discounts import (
    apply_overrides,
    compare_offers,
    price_offers,
    suggest_rates,
)
from payrank.operators.features import FEATURES, with_categories, with_features
from payrank.operators.indicators import (
    filter_registered,
    compute_indicators,
    unpaid_amount,
)
from payrank.operators.ledger import BILL_ID
from payrank.operators.persons import select_registered_documents
from payrank.operators.profiles import rank_clusters_by_score
from payrank.operators.register import get_accepted_persons, validate_keys
from payrank.operators.scoring import SCORE, add_points, scale_total, score_customers
from payrank.operators.validity.candidates import (
    CATEGORICAL_METHODS,
    STANDARD_METHODS,
    compare_methods,
)
from payrank.operators.validity.selection import Comparison
from payrank.plans import inputs, reuse
from payrank.sources.json_files import write_json_lines
from payrank.sources.tables import (
    BILL_CHANGES,
    BILLS,
    DISCOUNT_OVERRIDES,
    DISCOUNT_RULES,
    FINANCIAL_HEALTH,
    INDICATOR_SPECS,
    MANUAL_CUSTOMERS,
    PERSON_RAW,
    publish,
)
from payrank.stores.keyed import ROWS_PER_BUCKET
from payrank.stores.ledger import BillLedger
from payrank.stores.register import PersonRegister
from payrank.stores.scoring_model import score_with_model, save_model
from payrank.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    spread,
)

OFFER_METHODS = ("hierarchical", "kmeans")
_CHOICE_COLUMNS = [
    "method",
    "k",
    "cluster",
    "nm_segmento",
    "suggested_rate",
    "manual_rate",
    "rate",
]


def negotiation_offer_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    methods: Sequence[str] = OFFER_METHODS,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    workbooks: bool = False,
) -> DataFrame:
    """Assign each customer a discount based on their score and their cluster in the best model.

    Exports the `offers` as JSON, and writes candidate metrics to `measures` and the selected model
    to `choice`. If `workbooks` is set, the register is read from the uploaded workbooks.
    """
    folder = resolve_output_folder(spark, output_dir, "negotiation_offer_job")
    bills = BILLS.read_checked(spark, data_dir)
    persons = inputs.read_raw_register(spark, data_dir, folder, workbooks)
    scored = score_customers(bills, select_registered_documents(persons))
    customers = with_features(scored).select(DOCUMENT_COLUMN, SCORE, FEATURES)
    if CATEGORICAL_METHODS.intersection(methods):
        financial_health = FINANCIAL_HEALTH.read(spark, data_dir)
        customers = materialize(
            with_categories(customers, persons, financial_health, run_date)
        )

    comparison = compare_methods(customers, methods, sizes, seed)
    offers = _assign_rates_by_cluster(comparison, data_dir).select(
        DOCUMENT_COLUMN, SCORE, *_CHOICE_COLUMNS
    )
    _publish_choice(
        comparison.measures_table(), comparison.choice_table(), offers, folder
    )
    return offers


def custom_indicator_offer_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    workbooks: bool = False,
) -> DataFrame:
    """Score and cluster customers on user-defined indicators, and price each settlement offer.

    Exports the `offers` as JSON, and writes candidate metrics to `measures` and the selected model
    to `choice`. If `workbooks` is set, the register is read from the uploaded workbooks.
    """
    folder = resolve_output_folder(spark, output_dir, "custom_indicator_offer_job")
    definitions = read_custom_indicators(INDICATOR_SPECS.read(spark, data_dir))
    bills = BILLS.read_checked(spark, data_dir)
    persons = select_registered_documents(
        inputs.read_raw_register(spark, data_dir, folder, workbooks)
    )
    indicators = compute_custom_indicators(
        bills, definitions, run_date, also=[unpaid_amount()]
    )
    points = add_points(filter_registered(indicators, persons), definitions)
    scored = scale_total(points, sum_available_points(definitions))
    sorted_definitions = sorted(definitions, key=lambda indicator: indicator.title)
    featurized = with_features(scored, sorted_definitions)
    customers = featurized.select(
        DOCUMENT_COLUMN, FEATURES, SCORE, "num_valor_nao_pago"
    )

    comparison = compare_methods(customers, OFFER_METHODS, sizes, seed)
    offers = price_offers(_assign_rates_by_cluster(comparison, data_dir)).select(
        DOCUMENT_COLUMN,
        FEATURES,
        SCORE,
        *_CHOICE_COLUMNS,
        "rate_source",
        "debt",
        "offer_amount",
    )
    offers_to_export = offers.drop(FEATURES)
    _publish_choice(
        comparison.measures_table(), comparison.choice_table(), offers_to_export, folder
    )
    return offers


def portfolio_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Ingest uploaded persons and bill changes, and report the resulting changes to offers.

    Merges into the stored `register` and `ledger`, writes unreadable workbooks to `quarantine`,
    and exports the `offers` to issue, reprice or withdraw as JSON. Baseline offers always come
    from the raw register and the source bills, so a rerun produces the same actions.
    """
    folder = resolve_output_folder(spark, output_dir, "portfolio_refresh_job")
    register = PersonRegister(spark, f"{folder}/register")
    ledger = BillLedger(spark, f"{folder}/ledger")
    bills = BILLS.read_checked(spark, data_dir)
    accepted_persons = materialize(
        get_accepted_persons(validate_keys(PERSON_RAW.read(spark, data_dir)), run_date)
    )

    def merge_persons() -> None:
        register.start(accepted_persons)
        register.merge(
            inputs.read_raw_register(spark, data_dir, folder, workbooks=True), run_date
        )

    def merge_bills() -> DataFrame:
        """Merge bill changes into the ledger and return the deduplicated source bills.

        A newly initialized ledger has just stored them deduplicated, so its copy is reused.
        """
        is_new_ledger = not ledger.exists()
        ledger.start(bills)
        ledger.merge(BILL_CHANGES.read_checked(spark, data_dir))
        if is_new_ledger:
            return ledger.first_bills()
        return spread(bills, BILL_ID, ROWS_PER_BUCKET).distinct()

    def compute_offers(bills: DataFrame, persons: DataFrame) -> DataFrame:
        return inputs.build_offers(score_customers(bills, persons), data_dir)

    baseline_bills, _ = run_concurrently(spark, merge_bills, merge_persons)
    persons = register.persons()
    offers_before, offers_after = run_concurrently(
        spark,
        lambda: compute_offers(baseline_bills, accepted_persons),
        lambda: compute_offers(ledger.bills(), persons),
    )
    actions = materialize(compare_offers(offers_before, offers_after, persons))
    write_json_lines(
        actions.filter("action NOT IN ('keep', 'none')"), f"{folder}/offers"
    )
    return actions


def newcomer_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign new customers a score, segment and rate using a model fitted on the portfolio.

    New customers have bills and appear in the workbooks or manual entries, but not in the register.
    Saves the `model` unless `model_dir` points to one from an earlier run, writes unreadable
    workbooks to `quarantine`, and exports the `newcomers` as JSON.
    """
    folder = resolve_output_folder(spark, output_dir, "newcomer_scoring_job")
    indicators = materialize(compute_indicators(BILLS.read_checked(spark, data_dir)))
    registered_keys = inputs.read_registered_documents(spark, data_dir)
    if not model_dir:
        model_dir = f"{folder}/model"
        portfolio = filter_registered(indicators, registered_keys)
        save_model(portfolio, inputs.load_profiles(spark, data_dir), model_dir)

    uploaded_keys = select_registered_documents(
        inputs.read_raw_register(spark, data_dir, folder, workbooks=True)
    )
    incoming_keys = uploaded_keys.union(
        MANUAL_CUSTOMERS.read(spark, data_dir).select(DOCUMENT_COLUMN)
    )
    new_customers = filter_registered(
        indicators, incoming_keys.subtract(registered_keys)
    )
    scored = score_with_model(new_customers, model_dir)
    rules = DISCOUNT_RULES.read(spark, data_dir)
    suggested_rates = materialize(suggest_rates(scored, rules).drop("id_regra"))
    write_json_lines(suggested_rates, f"{folder}/newcomers")
    return suggested_rates


def chosen_model_reuse_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    fit: bool = True,
    cut_off: date = reuse.DEFAULT_CUT_OFF,
    methods: Sequence[str] = STANDARD_METHODS,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Select and save the best clustering on historical bills, then price current offers with it.

    Trains on bills dated up to `cut_off` and saves a new version to `model_dir`, which defaults to
    `model` in the output folder. If `fit` is false, the latest saved version is used unchanged.
    Writes the model's `measures` and `choice`, and exports the `offers` as JSON. `run_date` is
    only used to compute ages when the selected model needs categorical features.
    """
    folder = resolve_output_folder(spark, output_dir, "chosen_model_reuse_job")
    model_dir = model_dir or f"{folder}/model"
    bills = BILLS.read_checked(spark, data_dir)
    if fit:
        selector = SegmentationSelector(methods, sizes, seed)
        reuse.save_best_model(selector, bills, data_dir, model_dir, cut_off)

    model, customers = reuse.apply_latest_model(bills, data_dir, model_dir, run_date)
    offers = materialize(_price_offers_with_model(model, customers, data_dir))
    _publish_choice(model.tables.measures, model.tables.choice, offers, folder)
    return offers


def _price_offers_with_model(
    model: SegmentationModel, customers: DataFrame, data_dir: str
) -> DataFrame:
    """Price offers for the segmented customers, including their cluster at training time."""
    training_labels = model.tables.members.withColumnRenamed(
        "cluster", "fitted_cluster"
    )
    segmented = customers.join(training_labels, DOCUMENT_COLUMN, "left")
    return price_offers(_with_rates(segmented, data_dir)).select(
        DOCUMENT_COLUMN,
        *(
            "method",
            "k",
            "fitted_cluster",
            SCORE,
            "cluster",
            "medoid_document",
            "nm_segmento",
        ),
        *("rate", "debt", "offer_amount"),
    )


def _assign_rates_by_cluster(comparison: Comparison, data_dir: str) -> DataFrame:
    """Rank the selected model's clusters by score and assign each customer a discount rate."""
    return _with_rates(rank_clusters_by_score(comparison.chosen_labels()), data_dir)


def _with_rates(segmented: DataFrame, data_dir: str) -> DataFrame:
    spark = segmented.sparkSession
    suggested_rates = suggest_rates(segmented, DISCOUNT_RULES.read(spark, data_dir))
    return apply_overrides(suggested_rates, DISCOUNT_OVERRIDES.read(spark, data_dir))


def _publish_choice(
    measures: DataFrame, choice: DataFrame, offers: DataFrame, folder: str
) -> None:
    run_concurrently(
        offers.sparkSession,
        lambda: publish(measures.coalesce(1), f"{folder}/measures"),
        lambda: publish(choice.coalesce(1), f"{folder}/choice"),
        lambda: write_json_lines(offers, f"{folder}/offers"),
    )
