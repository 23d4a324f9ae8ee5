"""Apply a toxicity model to a corpus without a shuffle."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.texts import Columns, rebatch_by_text_size, map_texts, sanitize_text
from payrank.llm.toxicity.calibration import ExtremeValues, is_significant
from payrank.llm.toxicity.passages import Passage
from payrank.llm.toxicity.training import ToxicityModel
from payrank.llm.words import ALPHANUMERIC_WORD_RULE, split_words, find_word_spans

TOXICITY_THRESHOLD = 0.7

_TOXICITY_SCHEMA = """score double,
    passages array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>"""


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Columns = ("doc_id",)
) -> DataFrame:
    """Return each row's toxicity probability as `score`, along with its significant `passages`.

    Each text is scored in full and independently, so duplicate rows and null ids each get a result.
    A null or empty text scores the same as a text with no toxic words. Only the `keep` columns are
    passed through. Ties between passages go to the shorter one. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> dict[str, object]:
        scores, passages = _score_texts(texts, model)
        significant_passages = [
            (
                _filter_significant_passages(
                    text.as_py(), text_passages, model.extremes
                )
                if text_passages
                else []
            )
            for text, text_passages in zip(texts, passages)
        ]
        return {"score": scores, "passages": significant_passages}

    return map_texts(docs, score_batch, _TOXICITY_SCHEMA, keep)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows scoring below `threshold`, including null and empty texts, with columns unchanged.

    Only the text column is sent to the Python workers, and only the scores are returned.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([_score_texts(batch["text"], model)[0] for batch in batches])
        )

    return docs.filter(score_udf(sanitize_text()) < threshold)


def _score_texts(
    texts: pa.Array, model: ToxicityModel
) -> tuple[np.ndarray, list[list[Passage]]]:
    """Return the toxicity score and maximal passages of each text."""
    words, word_counts = split_words(texts, ALPHANUMERIC_WORD_RULE)
    passages = list(model.lexicon.passages(words, word_counts))
    evidence = [
        (
            model.extremes.evidence(
                [passage.score for passage in text_passages], n_words
            )
            if text_passages
            else 0.0
        )
        for text_passages, n_words in zip(passages, word_counts)
    ]
    return model.calibration.chance(np.array(evidence, float)), passages


def _filter_significant_passages(
    text: str, passages: list[Passage], distribution: ExtremeValues
) -> list[tuple]:
    starts, ends = find_word_spans(text, ALPHANUMERIC_WORD_RULE)
    return [
        (starts[passage.first], ends[passage.last], passage.score, math.exp(-surprisal))
        for passage in passages
        if is_significant(
            surprisal := distribution.surprise(passage.score, len(starts))
        )
    ]
