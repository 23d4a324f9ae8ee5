import random
from collections import Counter

import numpy as np
import pytest

from payrank.llm import mixing
from payrank.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from payrank.llm.queries import source_mix
from payrank.llm.tables import DOCUMENTS
from tests.llm.support import documents, edge_case_rows, collect_tuples


def count_words(text):
    return len((text or "").encode().split())


def compute_source_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows, rows, tolerance):
    sizes, targets = compute_source_targets(rows)
    sampled_words = Counter()
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert abs(row.copies - row.rate) < 1 or not row.size
        sampled_words[row.source] += row.taken
    assert sorted(row.size for row in plan_rows) == sorted(
        count_words(text) for _, text, _ in rows
    )
    assert dict(sampled_words) == pytest.approx(targets, rel=tolerance)


def make_skewed_rows():
    """Build rows with a hot source, long- and short-text sources, and some too small for their weight."""
    rng = random.Random(1)
    source_specs = {
        "hot": (3_000, 60),
        "Long": (150, 400),
        "short": (1_500, 20),
        None: (400, 60),
    }
    source_specs |= {
        "": (300, 60),
        "é": (3, 30),
        "😀": (200, 90),
        "～": (200, 50),
        "mute": (5, 0),
    }
    texts = [
        ("word " * rng.randint(0, max_words), source)
        for source, (n_docs, max_words) in source_specs.items()
        for _ in range(n_docs)
    ]
    return [(i, *row) for i, row in enumerate(texts)]


def test_meets_source_targets_and_preserves_mean_length(spark):
    rows = make_skewed_rows()
    keep_cols = ["doc_id", "source", "size"]

    result = plan_mix(
        documents(spark, rows), round_robin_weights(5, 2, 1), keep=keep_cols
    )

    plan_rows = result.collect()
    assert_meets_targets(plan_rows, rows, tolerance=0.005)
    sizes, rates = np.array([(row.size, row.rate) for row in plan_rows]).T
    uniform_rates = np.array(
        [row.target / max(row.source_size, 1) for row in plan_rows]
    )
    corpus_mean, tilted_mean, uniform_mean = (
        np.average(np.log1p(sizes), weights=sizes * rate)
        for rate in (1, rates, uniform_rates)
    )
    assert abs(tilted_mean - corpus_mean) < abs(uniform_mean - corpus_mean) / 5
    physical_plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "Arrow" not in physical_plan

    reordered_result = plan_mix(
        documents(spark, rows[::-1], 7), round_robin_weights(5, 2, 1), reread=True
    )
    assert collect_tuples(reordered_result, "doc_id", "taken") == collect_tuples(
        result, "doc_id", "taken"
    )


def find_root_by_bisection(func, low, high):
    """Return the root of an increasing function between `low` and `high`."""
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) < 0 else (low, mid)
    return high


def compute_reference_rates(rows):
    """Solve the optimality conditions by nested bisection over dense per-document arrays."""
    targets = compute_source_targets(rows)[1]
    sizes = np.array([count_words(text) for _, text, _ in rows])
    feature = np.log1p(sizes) - np.average(np.log1p(sizes), weights=sizes)
    feature /= np.average(feature**2, weights=sizes) ** 0.5
    source_masks = {
        source: np.array([row[2] == source for row in rows]) for source in targets
    }

    def solve_source_rates(mask, target, tilt):
        def compute_rates(multiplier):
            return np.minimum(np.exp(multiplier + tilt * feature[mask]), 3)

        return compute_rates(
            find_root_by_bisection(
                lambda multiplier: compute_rates(multiplier) @ sizes[mask] - target,
                -99,
                99,
            )
        )

    def solve_rates(tilt):
        rates = np.zeros(len(rows))
        for source, mask in source_masks.items():
            rates[mask] = solve_source_rates(mask, targets[source], tilt)
        return rates

    def compute_drift(tilt):
        return np.average(feature, weights=sizes * solve_rates(tilt))

    penalty = max(mixing.MIN_TILT_PENALTY, abs(compute_drift(0)) / mixing.MAX_TILT)
    return solve_rates(
        find_root_by_bisection(lambda tilt: compute_drift(tilt) + penalty * tilt, -5, 5)
    )


def test_rates_match_dense_solver(spark):
    rows = make_skewed_rows()

    plan_rows = (
        plan_mix(documents(spark, rows), round_robin_weights(5, 2, 1))
        .where("size > 0")
        .collect()
    )

    expected = compute_reference_rates(rows)[[row.doc_id for row in plan_rows]]
    assert [row.rate for row in plan_rows] == pytest.approx(expected, rel=1e-3)
    assert len(set(expected)) > 100


def make_contrasting_length_rows():
    short_rows = [(i, "a b", "a") for i in range(400)]
    return [*short_rows, (400, "w " * 900, "b"), (401, "w " * 700, "b")]


def test_meets_targets_when_mean_length_cannot_be_preserved(spark):
    rows = make_contrasting_length_rows()

    plan_df = plan_mix(
        documents(spark, rows), round_robin_weights(5, 2, 1), keep=["source"]
    )

    source_words_df = (
        plan_df.selectExpr("source", "rate * size AS words")
        .groupBy("source")
        .sum("words")
    )
    assert dict(source_words_df.collect()) == pytest.approx(
        compute_source_targets(rows)[1], rel=1e-4
    )


def test_raises_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_EVALUATIONS", 1)
    with pytest.raises(RuntimeError, match="misses a constraint"):
        plan_mix(
            documents(spark, make_contrasting_length_rows()),
            round_robin_weights(5, 2, 1),
        )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), round_robin_weights(5, 2, 1)).collect() == []


def make_fixed_length_docs(spark, n_docs, size_expr, source_expr="'one'"):
    text_expr = f"repeat('w ', int({size_expr})) AS text"
    return spark.range(n_docs).selectExpr(
        "id AS doc_id", text_expr, f"string({source_expr}) AS source"
    )


@pytest.mark.parametrize("share", [0.3, 0.9])
def test_samples_very_long_documents_and_meets_source_targets(spark, share):
    docs_df = make_fixed_length_docs(
        spark, 36_000, "IF(id < 36, 300000, 20 + id % 199)", "id % 12"
    )

    plan_pdf = plan_mix(
        docs_df, round_robin_weights(1), share, balance=(), keep=["source"]
    ).toPandas()

    source_totals = plan_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=1e-3
    )
    assert plan_pdf.copies[plan_pdf["size"] == 300_000].mean() == pytest.approx(
        share, abs=0.15
    )


def test_meets_target_at_rate_below_one_document_per_bucket(spark):
    plan_df = plan_mix(
        make_fixed_length_docs(spark, 10_000, "10"),
        round_robin_weights(1),
        0.0005,
        balance=(),
    )
    assert collect_tuples(plan_df.where("copies > 0"), "taken") == [(10,)] * 5


def test_duplicate_long_rows_are_rounded_individually(spark):
    docs_df = documents(spark, [(1, "w " * 1_000, "one")] * 10)
    assert (
        mix_sources(docs_df, round_robin_weights(1), share=0.3, balance=()).count() == 3
    )


def test_upsamples_edge_case_rows_unchanged(spark):
    rows = [(*row, "wanted") for row in edge_case_rows()] + [(1, "left out", "other")]
    docs_df = documents(spark, rows)

    mixed_df = mix_sources(
        docs_df, weights_by_name({"wanted": 1}), share=5.0, max_copies=2, balance=()
    )

    non_empty_rows = [row for row in rows[:-1] if count_words(row[1])]
    assert mixed_df.columns == docs_df.columns
    assert collect_tuples(mixed_df) == collect_tuples(
        documents(spark, non_empty_rows * 2)
    )


def test_job_meets_targets_within_tolerance(spark, dataset):
    data_dir = dataset("sf0.01").path
    docs_df = DOCUMENTS.read(spark, data_dir).select("doc_id", "text", "source")
    plan_rows = source_mix(spark, data_dir).join(docs_df, "doc_id").collect()
    assert_meets_targets(plan_rows, collect_tuples(docs_df), tolerance=0.02)
