"""Tests for saving the selected model and applying it later. All customers are synthetic."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline

import payrank
from payrank.ml.scaling import ScoreScaler
from payrank.ml.segmentation import SegmentationSelector
from payrank.operators.indicators import INDICATOR_COLUMNS, INDICATORS
from payrank.plans.offer_jobs import chosen_model_reuse_job, negotiation_offer_job
from tests.support import datasets

CUTOFF_DATE = date(2020, 6, 30)


def snapshot_at_cutoff(data, output_dir):
    """Build a dataset with the same persons and only the bills up to the cutoff date."""
    bills = data.query(
        f"FROM billing_transactions WHERE dt_transacao <= '{CUTOFF_DATE}'"
    ).to_pylist()
    tables = {"billing_transactions": bills, "person_raw": data.rows("person_raw")}
    contents = {name: [row.values() for row in rows] for name, rows in tables.items()}
    return datasets.build(output_dir, **contents)


def scale_with_old_bounds(old_data, data):
    """Return the current feature vectors and scores, min-max scaled with the old portfolio's bounds."""
    old_values, current_values = (
        np.column_stack(
            [dataset.column("customer_score", name) for name in INDICATOR_COLUMNS]
        )
        for dataset in (old_data, data)
    )
    scaled = (current_values - old_values.min(axis=0)) / np.ptp(old_values, axis=0)
    points = np.where(
        [indicator.higher_is_better for indicator in INDICATORS], scaled, 1 - scaled
    )
    old_totals = old_data.points.sum(axis=1)
    return points, ((points.sum(axis=1) - old_totals.min()) / np.ptp(old_totals)).clip(
        0, 1
    )


def test_unfitted_pipeline_preserves_params_after_save_and_load(spark, tmp_path):
    Pipeline(stages=[ScoreScaler(), SegmentationSelector(["pam"], [3], 7)]).save(
        f"{tmp_path}/plan"
    )
    stage = Pipeline.load(f"{tmp_path}/plan").getStages()[1]
    assert [stage.getOrDefault(name) for name in ("methods", "sizes", "seed")] == [
        ["pam"],
        [3],
        7,
    ]
