"""Fit a model on historical bills, and segment the current portfolio with a saved model."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DEFAULT_RUN_DATE
from payrank.functions.dates import subtract_one_year
from payrank.ml.scaling import ScoreScaler
from payrank.ml.segmentation import SegmentationSelector, SegmentationModel
from payrank.operators.indicators import filter_registered, compute_indicators
from payrank.plans import inputs
from payrank.stores.pipelines import load_pipeline, save_pipeline
from payrank.workspace import materialize

DEFAULT_CUT_OFF = subtract_one_year(DEFAULT_RUN_DATE)


def save_best_model(
    selector: SegmentationSelector,
    bills: DataFrame,
    data_dir: str,
    model_dir: str,
    cut_off: date,
) -> None:
    """Fit the scaler and best segmentation as of `cut_off`; save a new version to `model_dir`."""
    training_bills = bills.filter(F.col("dt_transacao") <= cut_off)
    portfolio = materialize(
        _build_portfolio(training_bills, data_dir, cut_off, selector.needs_categories)
    )
    pipeline_model = Pipeline(stages=[ScoreScaler(), selector]).fit(portfolio)
    save_pipeline(bills.sparkSession, pipeline_model, model_dir)


def apply_latest_model(
    bills: DataFrame, data_dir: str, model_dir: str, run_date: date
) -> tuple[SegmentationModel, DataFrame]:
    """Return the latest segmentation model in `model_dir` and its customer predictions."""
    pipeline_model = load_pipeline(bills.sparkSession, model_dir)
    model = pipeline_model.stages[-1]
    return model, pipeline_model.transform(
        _build_portfolio(bills, data_dir, run_date, model.needs_categories)
    )


def _build_portfolio(
    bills: DataFrame, data_dir: str, as_of: date, include_categories: bool
) -> DataFrame:
    customers = filter_registered(
        compute_indicators(bills),
        inputs.read_registered_documents(bills.sparkSession, data_dir),
    )
    return (
        inputs.categorized(customers, data_dir, as_of)
        if include_categories
        else customers
    )
