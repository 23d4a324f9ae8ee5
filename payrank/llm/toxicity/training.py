"""Train a toxicity model from document-level labels."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.functions.numbers import deterministic_sum
from payrank.llm.ragged import distinct, counts_to_parent_indices
from payrank.llm.similarity.shingles import compute_shingle_sets
from payrank.llm.staging import stored_steps
from payrank.llm.texts import rebatch_by_text_size, map_texts, sanitize_text
from payrank.llm.toxicity.calibration import Calibration, ExtremeValues
from payrank.llm.toxicity.log_odds import MIN_LOG_ODDS, LeaningWords, ClassCounts
from payrank.llm.toxicity.passages import Lexicon, hash_words_and_stems
from payrank.llm.words import ALPHANUMERIC_WORD_RULE, split_words
from payrank.operators.ordering import top_n_per_group
from payrank.workspace import Store

MAX_EXAMPLES = 20_000
NUM_FOLDS = 5

# Candidate log-likelihood ratio thresholds for filtering out word counts that are due to chance.
# Cross-validation picks one: large label sets support a strict threshold, small ones may need 0.
LIKELIHOOD_RATIOS = (10.0, 5.0, 2.5, 0.0)

_CLASSES = ("clean", "toxic")
_CLASS_FOLD_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in _CLASSES
]


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    extremes: ExtremeValues
    calibration: Calibration


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on a uniform sample of at most `max_examples` documents with a `toxic` label.

    Text is the only feature, and near-duplicates are approximately deduplicated. The extreme value
    distribution and the calibration are fitted on out-of-fold passage scores.

    Null labels and ids are ignored, and a document with several labels is toxic if any label is.
    Rows with the same id produce one example. If either class is missing, no word is treated as
    toxic and every text gets the smoothed label mean, capped at 0.5. This includes empty input.
    """
    with stored_steps(docs.sparkSession, "toxicity") as store:
        examples = store(_sample_examples(docs, labels, max_examples))
        *fold_candidates, full_candidates = _select_lexicon_candidates(
            store(_count_words(examples)), store
        )
        trial_lexicons = [
            [candidates.lexicon(ratio) for candidates in fold_candidates]
            for ratio in LIKELIHOOD_RATIOS
        ]
        out_of_fold_scores = store(
            _score_passages_out_of_fold(examples, trial_lexicons)
        )
        distributions = _fit_extreme_value_distributions(out_of_fold_scores)
        evidence_table = _aggregate_passage_evidence(out_of_fold_scores, distributions)
    fits = []
    for trial, (ratio, distribution) in enumerate(
        zip(LIKELIHOOD_RATIOS, distributions)
    ):
        loss, calibration = _calibrate(
            evidence_table.filter(pc.field("trial") == trial)
        )
        fits.append(
            (
                loss,
                ToxicityModel(
                    full_candidates.lexicon(ratio), distribution, calibration
                ),
            )
        )
    # A negative calibration slope means the model only fitted noise, so rank it last.
    return min(fits, key=lambda fit: (fit[1].calibration.slope < 0, fit[0]))[1]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents as `text`, `is_toxic` and `fold`, deduplicated by MinHash."""

    def compute_minhash(texts: pa.Array) -> dict[str, list]:
        return {
            "family": [
                shingles[:1].sum() for shingles in compute_shingle_sets(texts, width=5)
            ]
        }

    valid_labels = labels.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("bool_or(boolean(toxic)) AS is_toxic")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = top_n_per_group(labelled_docs, ["doc_id"], [F.desc("text")], 1)
    with_minhash = map_texts(
        examples, compute_minhash, "family bigint", ["text", "is_toxic"]
    )
    deduplicated = top_n_per_group(
        with_minhash, ["family"], [F.xxhash64("text"), "is_toxic"], 1
    )
    return deduplicated.selectExpr(
        "text", "is_toxic", f"pmod(family, {NUM_FOLDS}) AS fold"
    )


def _count_words(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each (`word`, `stem`) pair by class and fold."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words, counts = split_words(batch["text"], ALPHANUMERIC_WORD_RULE)
            pair_keys = words.indices.to_numpy().astype(np.int64) * len(
                batch
            ) + counts_to_parent_indices(counts)
            word_indices, example_indices = np.divmod(distinct(pair_keys), len(batch))
            doc_freqs = np.zeros(
                (len(_CLASS_FOLD_COLUMNS), len(words.dictionary)), np.int64
            )
            np.add.at(
                doc_freqs, (batch["cell"].to_numpy()[example_indices], word_indices), 1
            )
            yield pa.record_batch(
                [*hash_words_and_stems(words.dictionary), *doc_freqs], columns
            )

    columns = ["word", "stem", *_CLASS_FOLD_COLUMNS]
    with_class_fold = examples.selectExpr("text", "2 * fold + int(is_toxic) AS cell")
    partial_counts = with_class_fold.mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in columns)
    )
    return partial_counts.groupBy("word", "stem").agg(
        *(F.sum(name).alias(name) for name in _CLASS_FOLD_COLUMNS)
    )


def _aggregate_training_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum `clean` and `toxic` counts per `fit`: one per held-out fold, and a last on all folds."""

    def sum_excluding_fold(label: str, held_out_fold: int) -> str:
        return " + ".join(
            f"{label}_{fold}" for fold in range(NUM_FOLDS) if fold != held_out_fold
        )

    fit_exprs = (
        f"{n}, {sum_excluding_fold('clean', n)}, {sum_excluding_fold('toxic', n)}"
        for n in range(NUM_FOLDS + 1)
    )
    stack_expr = (
        f"stack({NUM_FOLDS + 1}, {', '.join(fit_exprs)}) AS (fit, clean, toxic)"
    )
    return counts.selectExpr(*keys, stack_expr)


def _select_lexicon_candidates(words: DataFrame, store: Store) -> list[LeaningWords]:
    """For each fit, collect counts for the few words that could enter a lexicon at any ratio."""
    sums = [F.expr(f"ifnull(sum({name}), 0) AS {name}") for name in _CLASS_FOLD_COLUMNS]
    totals = [
        ClassCounts(row.clean + 1, row.toxic + 1)
        for row in _aggregate_training_counts(words.agg(*sums)).collect()
    ]
    base_rate = F.lit([total.toxic_share for total in totals])[F.col("fit")]
    toxic_rate = ClassCounts(F.col("clean"), F.col("toxic")).expected_share(base_rate)
    is_candidate = toxic_rate * (1 - base_rate) >= 0.999 * math.exp(
        MIN_LOG_ODDS
    ) * base_rate * (1 - toxic_rate)

    stems = _aggregate_training_counts(words.groupBy("stem").agg(*sums), "stem").filter(
        is_candidate
    )
    stems = store(
        stems.withColumnsRenamed({label: f"stem_{label}" for label in _CLASSES})
    )
    word_counts = _aggregate_training_counts(words, "word", "stem").join(
        stems, ["fit", "stem"], "left"
    )
    candidates = (
        word_counts.filter(is_candidate | F.col("stem_toxic").isNotNull())
        .fillna(0)
        .toArrow()
    )
    return [
        LeaningWords.of(candidates.filter(pc.field("fit") == fit), total)
        for fit, total in enumerate(totals)
    ]


def _score_passages_out_of_fold(
    examples: DataFrame, trial_lexicons: list[list[Lexicon]]
) -> DataFrame:
    """Return the label, word count and out-of-fold passage scores per example and `trial`."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            for fold in pc.unique(batch["fold"]):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                words, counts = split_words(fold_batch["text"], ALPHANUMERIC_WORD_RULE)
                for trial, lexicons in enumerate(trial_lexicons):
                    passages = lexicons[fold.as_py()].passages(words, counts)
                    scores = [
                        [passage.score for passage in text_passages]
                        for text_passages in passages
                    ]
                    yield pa.record_batch(
                        {
                            "trial": np.full(len(fold_batch), trial),
                            "is_toxic": fold_batch["is_toxic"],
                            "words": counts,
                            "scores": pa.array(scores, pa.list_(pa.float64())),
                        }
                    )

    ddl = "trial bigint, is_toxic boolean, words bigint, scores array<double>"
    return examples.mapInArrow(score_partition, ddl)


def _fit_extreme_value_distributions(unseen: DataFrame) -> list[ExtremeValues]:
    """Fit the distribution of passage scores in clean examples for each trial."""
    total_score = deterministic_sum(
        "aggregate(scores, 0D, (sum, score) -> sum + score)"
    )
    sums = F.sum(F.size("scores")), total_score, F.sum("words")
    clean_stats = unseen.filter("NOT is_toxic").groupBy("trial").agg(*sums)
    stats_by_trial = {trial: stats for trial, *stats in clean_stats.collect()}
    return [
        ExtremeValues.fit(*stats_by_trial.get(trial, (0, 0.0, 0)), MIN_LOG_ODDS)
        for trial in range(len(LIKELIHOOD_RATIOS))
    ]


def _aggregate_passage_evidence(
    unseen: DataFrame, distributions: list[ExtremeValues]
) -> pa.Table:
    """Reduce the passage scores to a single evidence value per example and trial."""

    @F.arrow_udf("double")
    def evidence_udf(trials: pa.Array, scores: pa.Array, words: pa.Array) -> pa.Array:
        rows = zip(trials.to_pylist(), scores.to_pylist(), words.to_pylist())
        return pa.array(
            [distributions[trial].evidence(*example) for trial, *example in rows],
            pa.float64(),
        )

    evidence_df = unseen.select(
        "trial", "is_toxic", evidence_udf("trial", "scores", "words").alias("sum")
    )
    return evidence_df.toArrow().sort_by(
        [("is_toxic", "ascending"), ("sum", "ascending")]
    )


def _calibrate(evidence_table: pa.Table) -> tuple[float, Calibration]:
    """Fit a calibration on one trial's examples and return the log loss and the calibration."""
    evidence = evidence_table["sum"].to_numpy()
    is_toxic = evidence_table["is_toxic"].to_numpy().astype(bool)
    calibration = Calibration.fit(evidence, is_toxic)
    probs = calibration.chance(evidence)
    return float(-np.log(np.where(is_toxic, probs, 1 - probs)).sum()), calibration
