"""Tests for toxicity scoring. The "toxic" words used here are made-up placeholders."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payrank.llm.queries import document_toxicity, is_held_out
from payrank.llm.tables import DOCUMENTS, LABELS
from payrank.llm.toxicity import training
from payrank.llm.toxicity.calibration import ExtremeValues
from payrank.llm.toxicity.passages import maximal_passages
from payrank.llm.toxicity.scoring import drop_toxic, score_toxicity
from payrank.llm.toxicity.training import _sample_examples, fit_toxicity_model
from payrank.operators.small_tables import create_literal_table
from tests.llm.support import documents, edge_case_rows, random_text, collect_tuples

LABEL_COLUMNS = "doc_id bigint, toxic int"


def find_max_scoring_spans(scores, offset=0):
    """Find the highest-scoring span (shortest on ties), then recurse to its left and right."""
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    if max(scores, default=0) <= 0:
        return []
    i, j = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best = (offset + i, offset + j - 1, sum(scores[i:j]))
    return [
        *find_max_scoring_spans(scores[:i], offset),
        best,
        *find_max_scoring_spans(scores[j:], offset + j),
    ]


@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_passages_match_brute_force(scores):
    assert maximal_passages(np.array(scores, float)) == find_max_scoring_spans(scores)


def test_surprisal_decreases_with_text_length_and_evidence_is_additive():
    distribution = ExtremeValues(rate=1e-5, decay=1.0, floor=2.5)
    assert distribution.surprise(8, 100) > distribution.surprise(8, 100_000) > 0
    assert distribution.evidence([8, 8], 100) == 2 * distribution.evidence([8], 100)
    assert distribution.evidence([5_000], 100) > distribution.evidence([], 100) == 0


def make_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    words = random_text(seed, num_words).split()
    for _ in range(3):
        toxic_word = rng.choice(["zork", "blarg", f"grunk{rng.randrange(500)}"])
        words.insert(rng.randrange(num_words), toxic_word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_toxic_text(i) if i % 8 == 0 else random_text(i, 80))
        for i in range(600)
    ]
    rows += [
        (1_000 + 8 * i, make_toxic_text("copied") + " harmless") for i in range(60)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows]
    labels += [(8, 0), (9001, 0), (9003, None), (9006, 0), (None, 1), (77_777, 1)]
    docs_df = documents(spark, rows + edge_case_rows())
    return fit_toxicity_model(
        docs_df, create_literal_table(spark, labels, LABEL_COLUMNS)
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = ["ZORK w1 blarg, zork", "grunkish grunkest blarg"]
    text = f"é {random_text(1, 30_000)} {passages[0]} {random_text(2, 30_000)} {passages[1]}"

    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()

    assert row.score > 0.9
    assert [text[passage.start : passage.end] for passage in row.passages] == passages


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        (1, random_text("new", 500)),
        (2, "harmless harmless harmless"),
        *edge_case_rows(),
    ]
    docs_df = documents(
        spark,
        [*clean_rows, (3, make_toxic_text("new")), (None, make_toxic_text("newer"))],
    )
    assert collect_tuples(drop_toxic(docs_df, model)) == collect_tuples(
        documents(spark, clean_rows)
    )


def test_learns_toxic_words_from_only_four_examples(spark):
    toxic_phrase = "zork blarg grunk"
    rows = [
        (i, f"{random_text(i, 80, 50)} {toxic_phrase * (i < 4)}") for i in range(30)
    ]
    labels_df = create_literal_table(
        spark, [(i, int(i < 4)) for i in range(30)], LABEL_COLUMNS
    )
    docs_df = documents(
        spark,
        [
            (1, f"{toxic_phrase} {random_text('new', 80, 50)}"),
            (2, random_text("new", 80, 50)),
        ],
    )

    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(documents(spark, rows), labels_df)
    )

    toxic, clean = sorted(scored_df.collect())
    assert [(passage.start, passage.end) for passage in toxic.passages] == [
        (0, len(toxic_phrase))
    ]
    assert toxic.score > 0.7 > clean.score and not clean.passages


def compute_unsmoothed_log_odds(texts, labels, words):
    """Return the log-odds of each word, without adjusting the counts for sampling uncertainty."""
    examples = zip(texts, labels)
    counts = Counter(
        (word, toxic) for text, toxic in examples for word in set(text.split())
    )
    totals = [
        1 + sum(n for (_, word_label), n in counts.items() if word_label == label)
        for label in (0, 1)
    ]

    def estimate(matches, prior):
        clean, toxic = (
            sum(counts[word, label] for word in matches) for label in (0, 1)
        )
        toxic_rate = (toxic + prior) / (clean + toxic + 1)
        return toxic_rate, math.log(
            toxic_rate / (1 - toxic_rate) * totals[0] / totals[1]
        )

    def score_word(word):
        base_rate = totals[1] / sum(totals)
        prefix_rate, log_odds = estimate(
            [other for other in vocabulary if other[:5] == word[:5]], base_rate
        )
        return estimate([word], prefix_rate if log_odds >= 2.5 else base_rate)[1]

    vocabulary = {word for word, _ in counts}
    toxic_words = [word for word in vocabulary if score_word(word) >= 2.5]
    clean, toxic = (
        1 - sum(counts[word, label] for word in toxic_words) / totals[label]
        for label in (0, 1)
    )
    return [
        score_word(word) if score_word(word) >= 2.5 else math.log(toxic / clean)
        for word in words
    ]


def test_log_odds_and_scores_match_reference_without_codegen_fallback(
    spark, configure, monkeypatch
):
    configure("spark.sql.codegen.fallback", "false")
    monkeypatch.setattr(training, "LIKELIHOOD_RATIOS", (0.0,))
    labels = [int(i % 12 == 0) for i in range(240)]
    texts = [
        make_toxic_text(i, 40) if toxic else random_text(i, 40)
        for i, toxic in enumerate(labels)
    ]
    words = f"{make_toxic_text('new', 20)} grunkish {random_text('rest', 15)}".split()

    model = fit_toxicity_model(
        documents(spark, list(enumerate(texts))),
        create_literal_table(spark, enumerate(labels), LABEL_COLUMNS),
    )

    expected = compute_unsmoothed_log_odds(texts, labels, words)
    assert model.lexicon.scores(pa.array(words).dictionary_encode()) == pytest.approx(
        expected
    )
    rate, decay, floor = model.extremes
    p_values = [
        -math.expm1(-rate * len(words) * math.exp(-decay * (score - floor)))
        for _, _, score in find_max_scoring_spans(expected)
    ]
    evidence = sum(-math.log(p_value) for p_value in p_values if p_value < 0.05)
    odds = (
        math.exp(model.calibration.intercept)
        * (1 + evidence) ** model.calibration.slope
    )
    scored_df = score_toxicity(documents(spark, [(1, " ".join(words))]), model)
    assert evidence > 0 and scored_df.first().score == pytest.approx(odds / (1 + odds))


def test_empty_input_returns_no_rows(spark):
    empty_docs_df = documents(spark, [])
    empty_labels_df = create_literal_table(spark, [], LABEL_COLUMNS)
    assert score_toxicity(
        empty_docs_df, fit_toxicity_model(empty_docs_df, empty_labels_df)
    ).isEmpty()


def test_held_out_labels_do_not_affect_scores(spark, dataset, tmp_path):
    data_dir = dataset("sf0.01").path
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    LABELS.read(spark, data_dir).withColumn("toxic", flipped_label).write.parquet(
        LABELS.path(tmp_path)
    )
    DOCUMENTS.read(spark, data_dir).write.parquet(DOCUMENTS.path(tmp_path))
    assert collect_tuples(document_toxicity(spark, tmp_path)) == collect_tuples(
        document_toxicity(spark, data_dir)
    )


def test_model_without_labels_returns_neutral_scores(spark):
    docs_df = documents(spark, [(1, make_toxic_text(1)), (2, None)])
    untrained_model = fit_toxicity_model(
        docs_df, create_literal_table(spark, [], LABEL_COLUMNS)
    )
    assert collect_tuples(score_toxicity(docs_df, untrained_model)) == [
        (1, 0.5, []),
        (2, 0.5, []),
    ]


def test_training_on_only_toxic_labels_keeps_clean_documents(spark):
    docs_df = documents(
        spark, [*((i, make_toxic_text(i)) for i in range(20)), (20, random_text(1, 50))]
    )
    labels_df = create_literal_table(spark, [(i, 1) for i in range(20)], LABEL_COLUMNS)
    assert (20,) in collect_tuples(
        drop_toxic(docs_df, fit_toxicity_model(docs_df, labels_df)), "doc_id"
    )


def test_sampling_respects_max_examples_with_duplicate_doc_ids(spark):
    docs_df = documents(spark, [(min(i, 2), random_text(i, 30)) for i in range(300)])
    labels_df = create_literal_table(spark, [(0, 0), (1, 1), (2, 0)], LABEL_COLUMNS)
    assert _sample_examples(docs_df, labels_df, max_examples=3).count() == 3


def test_document_toxicity_is_accurate_on_held_out_labels(spark, dataset):
    data_dir = dataset("sf0.1").path
    predictions_df = document_toxicity(spark, data_dir).join(
        LABELS.read(spark, data_dir), "doc_id"
    )

    predicted, toxic = np.array(
        collect_tuples(predictions_df.filter("held_out"), "predicted", "toxic")
    ).T

    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.005
