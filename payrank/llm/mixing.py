"""Resample sources to target weights with entropy balancing (Hainmueller, 2012).

Finds the sampling rates that maximize entropy per word subject to two constraints: each source
meets its target word count, and the mean of selected features, such as length, is the same in the
mix as in the corpus. The rates have the form

    rate = min(max_copies, exp(source multiplier + tilt . features)).

The multipliers and tilt are found by minimizing the convex dual with Newton's method. The source
block of the Hessian is diagonal, so any number of sources can stay in a DataFrame: Spark eliminates
them, leaving a linear system with one equation per feature. Only the DataFrame API is used.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrank.conventions import DEFAULT_SEED
from payrank.functions.draws import seeded_hash, uniform
from payrank.operators.ordering import with_row_number, with_exclusive_cumsum
from payrank.workspace import materialize_with_metrics, stored

MAX_COPIES = 3

# Newton's method stops when every constraint is met within this relative tolerance. It usually
# converges in under ten evaluations, and raises an error after MAX_EVALUATIONS.
TOLERANCE = 1e-5
MAX_EVALUATIONS = 500

# An L2 penalty on the tilt relaxes the feature constraints when they conflict with the targets. It
# is increased as needed to keep the tilt, per standard deviation of the features, within MAX_TILT.
MIN_TILT_PENALTY = 0.02
MAX_TILT = 4.0

# Split each source's sampling queue into chunks of up to about this size to spread it across tasks.
DOCS_PER_CHUNK = 500

# Documents with more than this fraction of their source's words are rounded first, one at a time.
LONG_DOC_FRACTION = 0.001

_CHUNK_KEYS = ["source_key", "is_long", "lot"]
_PLAN_COLUMNS = ["size", "source_size", "target", "taken", "rate", "copies"]


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    count = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(count, F.lit(0)).cast("bigint")


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    cases = [
        F.when(F.col("source") == source, weight) for source, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` to sources cyclically, in `source_rank` order."""
    return F.lit(list(weights))[F.col("source_rank") % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    balance: Sequence[str] = ("ln(1 + size)",),
    seed: int = DEFAULT_SEED,
    keep: Sequence[Column | str] = ("doc_id",),
    reread: bool = False,
) -> DataFrame:
    """Return each row's sampling `rate`, its number of `copies`, and their word count as `taken`.

    A `share` of the corpus word count is allocated to sources in proportion to `weight`, an
    expression over `source` and `source_rank` (zero-based, in code point order, nulls last). Each
    `target` is capped at `max_copies` times the `source_size`, and the excess is redistributed by
    weight. `balance` lists SQL expressions over a row and its `size` in words whose word-weighted
    mean the mix should preserve. The result is deterministic.

    Null is a valid source. A null or negative weight is treated as 0, and a null feature is imputed
    with the mean. Documents without words get no copies. Duplicate rows and rows with null ids are
    ordinary documents; among fully tied rows, any may get the extra copy. Long texts are never
    split. Only the columns in `keep` are passed through, except those that collide with an output
    column. Empty input returns no rows. Raises an error if the solver does not converge.

    The `keep` columns are materialized with the word counts so each text is read only once. If they
    are large, set `reread` to rescan the documents for the output instead of storing a copy.
    """
    features = [f"feature_{i}" for i in range(len(balance))]
    inputs = docs.withColumns({"kept": F.struct(*keep), "size": word_count()})
    featurized = inputs.select(
        "kept",
        "size",
        F.expr("coalesce(concat('0', source), '1') AS source_key"),
        seeded_hash(seed, "mix", "doc_id", "text").alias("ticket"),
        *(F.expr(f"double({expr}) AS {name}") for expr, name in zip(balance, features)),
    )
    rows = stored(featurized.drop("kept") if reread else featurized)
    # Documents with equal source and features get the same rate, so the solver only needs one
    # aggregated row (cell) per group.
    by_cell = rows.groupBy("source_key", *features)
    cells = stored(by_cell.agg(F.sum("size").alias("words"), F.count("*").alias("n")))
    standardized = _standardize_features(cells, features)
    sources = stored(_compute_source_targets(cells, weight, share, max_copies))
    sources, tilt = _solve_dual(
        cells.withColumns(standardized), sources, features, max_copies
    )
    rate = F.least(F.exp(_log_rate(features, tilt)), F.lit(float(max_copies)))

    def assign_rates_and_chunks(df: DataFrame) -> DataFrame:
        joined = df.withColumns(standardized).join(sources, "source_key", "left")
        return _assign_chunks(joined.withColumn("rate", rate))

    rounded = _round_to_copies(
        assign_rates_and_chunks(featurized if reread else rows),
        _allocate_chunk_quotas(assign_rates_and_chunks(rows)),
    )
    plan = rounded.withColumn("taken", F.expr("copies * size"))
    passthrough_columns = [
        name
        for name in featurized.select("kept.*").columns
        if name.lower() not in _PLAN_COLUMNS
    ]
    return plan.select(
        *(F.col("kept")[name].alias(name) for name in passthrough_columns),
        *_PLAN_COLUMNS,
    )


def mix_sources(docs: DataFrame, weight: Column, **options: object) -> DataFrame:
    """Repeat each row as many times as `plan_mix` specifies, with all columns unchanged."""
    plan = plan_mix(
        docs, weight, keep=[F.struct("*").alias("row")], reread=True, **options
    )
    return plan.selectExpr("inline(array_repeat(row, int(copies)))")


def _standardize_features(
    cells: DataFrame, features: Sequence[str]
) -> dict[str, Column]:
    """Return expressions that scale each feature to word-weighted mean 0 and variance 1."""
    standardized = {}
    for name in features:
        moment_exprs = (
            f"try_divide(sum(words * pow({name}, {n})), sum(words))" for n in (1, 2)
        )
        moments = cells.filter(f"{name} IS NOT NULL").selectExpr(*moment_exprs).first()
        mean, mean_square = (moment or 0.0 for moment in moments)
        variance = mean_square - mean**2
        scale = 1 / math.sqrt(variance) if variance > 1e-9 * mean_square else 0.0
        standardized[name] = F.coalesce((F.col(name) - mean) * scale, F.lit(0.0))
    return standardized


def _compute_source_targets(
    cells: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Return each source's size, `target`, chunk count (`lots`) and `multiplier` at zero tilt."""
    sources = cells.groupBy("source_key").agg(
        F.expr("sum(words) AS source_size"),
        F.expr(f"ceil(sum(n) / {DOCS_PER_CHUNK}) AS lots"),
    )
    ranked = with_row_number(sources, ["source_key"], "position").selectExpr(
        "*",
        "IF(source_key = '1', NULL, substr(source_key, 2)) AS source",
        "position - 1 AS source_rank",
    )
    weighted = ranked.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    weighted, metrics = materialize_with_metrics(weighted, words=F.sum("source_size"))

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight = 0.0
    capacity = F.col("source_size") * float(max_copies)
    prev_n_capped = None
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        sum_exprs = F.sum(F.when(is_capped, capacity)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        n_capped, capped_words, uncapped_weight = weighted.agg(
            F.count_if(is_capped), *sum_exprs
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (share * metrics["words"] - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped

    target = F.least(capacity, F.col("weight") * words_per_weight)
    # Zero-target and capped sources start with extreme multipliers, so all their rates saturate.
    multiplier = (
        F.when(target <= 0, -800.0)
        .when(target >= capacity, 50.0)
        .otherwise(F.ln(target / F.col("source_size")))
    )
    columns = target.alias("target"), multiplier.alias("multiplier")
    return weighted.select("source_key", "source_size", "lots", *columns)


def _log_rate(features: Sequence[str], tilt: np.ndarray) -> Column:
    return sum(
        (F.col(name) * coef for name, coef in zip(features, tilt.tolist())),
        F.col("multiplier"),
    )


class _DualState(NamedTuple):
    """The dual evaluated at given multipliers and `tilt`, with the Newton step from that point.

    `sources` holds each source's multiplier and its `step`.
    """

    sources: DataFrame
    tilt: np.ndarray
    tilt_step: np.ndarray
    penalty: float
    objective: float
    error: float


def _solve_dual(
    cells: DataFrame, sources: DataFrame, features: Sequence[str], max_copies: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the sources with fitted multipliers, and the tilt. Backtracks by halving the step."""
    tilt = np.zeros(len(features))
    current = _evaluate_dual(
        cells, sources, features, tilt, max_copies, MIN_TILT_PENALTY
    )
    best, step_size = current, 1.0
    for _ in range(MAX_EVALUATIONS):
        if current.error <= TOLERANCE:
            return sources, tilt
        if current.objective <= best.objective + TOLERANCE**2:
            best, step_size = current, 1.0
        else:
            step_size /= 2
        updated = best.sources.withColumn(
            "multiplier", F.col("multiplier") + step_size * F.col("step")
        )
        sources = updated.select(sources.columns)
        tilt = best.tilt + step_size * best.tilt_step
        current = _evaluate_dual(
            cells, sources, features, tilt, max_copies, best.penalty
        )
    raise RuntimeError(
        f"the mix still misses a constraint by {best.error:.2g} after {MAX_EVALUATIONS} "
        "evaluations; balance fewer features"
    )


def _evaluate_dual(
    cells: DataFrame,
    sources: DataFrame,
    features: Sequence[str],
    tilt: np.ndarray,
    max_copies: int,
    penalty: float,
) -> _DualState:
    """Aggregate the objective, gradient and Hessian per source in one pass over the cells."""
    excess = F.greatest(_log_rate(features, tilt) - math.log(max_copies), F.lit(0.0))
    weighted_cells = cells.join(sources, "source_key", "left").withColumns(
        {
            "excess": excess,
            "taken": F.col("words") * F.exp(_log_rate(features, tilt) - excess),
        }
    )
    feature_pairs = list(product(features, repeat=2))
    # A capped rate has zero derivative, so it does not contribute to the Hessian.
    uncapped_words = "IF(excess > 0, 0, taken)"
    source_aggs = [
        "sum(taken * (1 + excess)) - multiplier * target AS objective",
        "sum(taken) - target AS miss",
        # Floor the curvature at the absolute residual to keep a multiplier's own step within 1.
        f"greatest(sum({uncapped_words}), abs(sum(taken) - target), 1e-9 * target, 1e-9) AS curvature",
        *(f"sum(taken * {f}) AS miss_{f}" for f in features),
        *(f"sum({uncapped_words} * {f}) AS with_{f}" for f in features),
        *(f"sum({uncapped_words} * {f} * {g}) AS {f}_{g}" for f, g in feature_pairs),
    ]
    # Schur complement: the feature equations after eliminating the multipliers.
    global_aggs = {
        "words": "sum(target)",
        "objective": "sum(objective)",
        "error": "max(abs(miss) / greatest(target, 1))",
        **{f: f"sum(miss_{f} - with_{f} * miss / curvature)" for f in features},
        **{
            f"{f}_{g}": f"sum({f}_{g} - with_{f} * with_{g} / curvature)"
            for f, g in feature_pairs
        },
    }
    source_stats, metrics = materialize_with_metrics(
        weighted_cells.groupBy(sources.columns).agg(*map(F.expr, source_aggs)),
        stored,
        **{name: F.expr(f"ifnull({expr}, 0)") for name, expr in global_aggs.items()},
    )
    total_words = max(metrics["words"], 1)
    n_features = len(features)
    gradient = np.array([metrics[f] for f in features]) / total_words + penalty * tilt
    if not tilt.any():
        penalty = max(penalty, np.linalg.norm(gradient) / MAX_TILT)
    hessian = (
        np.array([metrics[f"{f}_{g}"] for f, g in feature_pairs]).reshape(
            n_features, n_features
        )
        / total_words
    )
    tilt_step = -np.linalg.solve(hessian + penalty * np.eye(n_features), gradient)
    cross_terms = (
        F.col(f"with_{f}") * delta for f, delta in zip(features, tilt_step.tolist())
    )
    return _DualState(
        sources=source_stats.withColumn(
            "step", -sum(cross_terms, F.col("miss")) / F.col("curvature")
        ),
        tilt=tilt,
        tilt_step=tilt_step,
        penalty=penalty,
        objective=metrics["objective"] / total_words + penalty * tilt @ tilt / 2,
        error=np.abs(gradient).max(initial=metrics["error"]),
    )


def _assign_chunks(df: DataFrame) -> DataFrame:
    """Add the guaranteed `copies`, and the sort key (`place`) and chunk (`lot`) for an extra one."""
    draw = uniform(F.col("ticket"))
    probability = F.col("rate") - F.floor("rate")
    rows = df.withColumns(
        {
            "is_long": F.col("size") > LONG_DOC_FRACTION * F.col("source_size"),
            "place": F.try_divide(draw * (1 - probability), (1 - draw) * probability),
            "copies": F.floor("rate"),
        }
    )
    # The density of ln(place) is at most 1/4 for any rates. `place` is null for integer rates.
    chunk_expr = "coalesce(floor(ln(place) * lots / 4), pmod(ticket, lots))"
    return rows.withColumn("lot", F.expr(f"IF(is_long, ticket, {chunk_expr})"))


def _round_to_copies(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Round each rate down or up so that every source is within half a document of its quota.

    Long documents are decided first. The rest are ranked for an extra copy by Pareto sampling
    (Rosén, 1997), so each one's inclusion probability approximates its fractional rate. The chunk
    that exhausts a source's quota is filled in three passes: until the next document would not fit,
    again among the documents that still fit, and finally allowing an overshoot that reduces the
    error.
    """
    rows = rows.join(quotas.hint("merge"), _CHUNK_KEYS, "left")
    chunk_window = Window.partitionBy(_CHUNK_KEYS).orderBy("place", "ticket")
    full_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    for overshoot in (0.0, 0.0, 0.5):
        selected_words = F.sum(F.expr("(copies - floor(rate)) * size")).over(
            full_window
        )
        rows = rows.withColumn("due", F.expr("ifnull(allotted, 0)") - selected_words)
        is_eligible = F.expr(f"copies < rate AND size * {1 - overshoot}D <= due")
        cumulative_words = F.sum(F.when(is_eligible, F.col("size"))).over(
            running_window
        )
        is_selected = is_eligible & (
            cumulative_words - F.col("size") * overshoot <= F.col("due")
        )
        rows = rows.withColumn("copies", F.col("copies") + is_selected.cast("int"))
    return rows.withColumn("copies", F.expr("IF(size > 0, copies, 0)"))


def _allocate_chunk_quotas(rows: DataFrame) -> DataFrame:
    """Return each chunk's word quota (`allotted`): long documents first, then the rest in order."""
    candidates = rows.filter("copies < rate").withColumn(
        "due", F.expr("(rate - copies) * size")
    )
    long_texts_agg = (
        "collect_list(IF(is_long, struct(size, lot, place, due), NULL)) AS texts"
    )
    chunk_aggs = "sum(size) AS words", "sum(due) AS due", long_texts_agg
    chunks = stored(candidates.groupBy(_CHUNK_KEYS).agg(*map(F.expr, chunk_aggs)))
    sources = chunks.groupBy("source_key").agg(
        F.expr("sum(words) AS words"),
        F.expr("round(sum(due), 3) AS due"),
        F.expr(
            "sort_array(flatten(collect_list(IF(is_long, texts, NULL))), false) AS texts"
        ),
    )
    long_samples = stored(
        sources.select("source_key", _sample_long_texts().alias("settled"))
    )
    selected_long = long_samples.selectExpr(
        "source_key", "true AS is_long", "inline(settled.served)"
    )
    long_quotas = selected_long.groupBy(_CHUNK_KEYS).agg(
        F.expr("double(sum(size)) AS allotted")
    )

    # Use one range-partitioned cumulative sum over all sources, so a skewed source is split too.
    short_chunks = chunks.filter("NOT is_long").select(*_CHUNK_KEYS, "words")
    chunk_offsets = stored(
        with_exclusive_cumsum(short_chunks, ["source_key", "lot"], "words", "ahead")
    )
    source_offsets = chunk_offsets.groupBy("source_key").agg(
        F.min("ahead").alias("front")
    )
    source_quotas = source_offsets.join(long_samples, "source_key").selectExpr(
        "source_key", "front", "settled.due"
    )
    quota_expr = F.expr("least(due - (ahead - front), words) AS allotted")
    short_quotas = chunk_offsets.join(stored(source_quotas), "source_key").select(
        *_CHUNK_KEYS, quota_expr
    )
    return long_quotas.union(short_quotas.filter("allotted > 0"))


def _sample_long_texts() -> Column:
    """Sample a source's long `texts`, longest first, into `served` and the remaining quota `due`.

    Each text is selected by its random draw, with the odds adjusted to offset the surplus or
    deficit from earlier draws. If the shorter texts could not compensate for one of the outcomes,
    the outcome with the smaller error is chosen instead.
    """

    def sample_text(acc: Column, text: Column) -> Column:
        quota = acc["due"]
        expected = acc["expected"]
        words = acc["words"]
        size = text["size"]
        overshoot, shortfall = (
            F.greatest(error, F.lit(0.0))
            for error in (size - quota, quota - (words - size))
        )
        is_drawn = text["place"] * expected * (words - quota) < quota * (
            words - expected
        )
        is_selected = F.when(overshoot == shortfall, is_drawn).otherwise(
            overshoot < shortfall
        )
        entry = F.struct(text["lot"].alias("lot"), size.alias("size"))
        appended = F.array_append(acc["served"], entry)
        return F.struct(
            F.when(is_selected, quota - size).otherwise(quota).alias("due"),
            (expected - text["due"]).alias("expected"),
            (words - size).alias("words"),
            F.when(is_selected, appended).otherwise(acc["served"]).alias("served"),
        )

    schema = """struct<due: double, expected: double, words: bigint,
        served: array<struct<lot: bigint, size: bigint>>>"""
    return F.aggregate(
        "texts", F.struct("due", "due", "words", F.array()).cast(schema), sample_text
    )
