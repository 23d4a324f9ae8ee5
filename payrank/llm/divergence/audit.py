"""Report pairwise distances between sources and each source's most overrepresented terms."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrank.llm.divergence.columns import (
    SOURCES_PER_BLOCK,
    TERMS_PER_PAGE,
    run_length_encode_columns,
    compute_pairwise_distances,
    reorder_vocabulary,
)
from payrank.llm.divergence.terms import (
    GROUP_KEYS,
    TermFrequencies,
    compute_term_frequencies,
)
from payrank.llm.staging import stored_steps
from payrank.operators.ordering import top_n_per_group
from payrank.workspace import materialize

MIN_DOCS = 30
SMOOTHING = 5
TOP_TERMS = 50


class SourceAudit(NamedTuple):
    """Two reports grouped by `lang` and `source`, each with a 1-based `rank`.

    * `pairs`: every `other` source in the language, ranked by descending `distance`.
    * `terms`: the most overrepresented `term`s, with their `count`, `share` and `excess` over the
      language baseline.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
    terms_per_page: int = TERMS_PER_PAGE,
    sources_per_block: int = SOURCES_PER_BLOCK,
) -> SourceAudit:
    """Compare the exact term frequency distributions of the sources within each language.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Each language's
    vocabulary contains the terms that appear in at least `min_docs` of its rows. A term's share is
    its relative frequency in parts per billion, after adding `smoothing` to every count. The
    distance between two sources is the L1 distance of their shares, which is two billion times
    their total variation distance. Ties are broken by UTF-8 order. `terms_per_page` and
    `sources_per_block` only affect task size.

    A null text, language or source is treated as an empty string. A source with no terms has a
    uniform distribution, and all distances are 0 in a language with no terms. Every row is counted,
    including duplicates and rows with null ids, and texts are never truncated. Other columns are
    ignored, and empty input yields empty reports.
    """
    if smoothing < 1:
        raise ValueError(
            "the smoothing must be at least 1, or a silent source has no shares"
        )
    with stored_steps(docs.sparkSession, "source_audit") as store:
        frequencies = compute_term_frequencies(docs, min_docs, smoothing, store)
        encoded_df = run_length_encode_columns(
            frequencies, store(reorder_vocabulary(frequencies, store)), terms_per_page
        )
        distances_df = compute_pairwise_distances(
            store(encoded_df), frequencies.groups, sources_per_block, store
        )
        pairs_df = _rank_source_pairs(distances_df)
        terms_df = _find_overrepresented_terms(frequencies, top_terms)
        return SourceAudit(materialize(pairs_df), materialize(terms_df))


def _rank_source_pairs(distances_df: DataFrame) -> DataFrame:
    symmetric_pairs_expr = "stack(2, source, other, other, source) AS (source, other)"
    rank_window = Window.partitionBy(GROUP_KEYS).orderBy(F.desc("distance"), "other")
    pairs_df = distances_df.selectExpr("lang", symmetric_pairs_expr, "distance")
    return pairs_df.withColumn("rank", F.row_number().over(rank_window))


def _find_overrepresented_terms(frequencies: TermFrequencies, top_n: int) -> DataFrame:
    baseline_df = frequencies.vocabulary.withColumnRenamed("share", "usual")
    overrepresented_df = frequencies.cells.join(baseline_df, ["lang", "term"]).filter(
        "share > usual"
    )
    excess_df = overrepresented_df.selectExpr(
        *frequencies.cells.columns, "share - usual AS excess"
    )
    return top_n_per_group(
        excess_df, GROUP_KEYS, [F.desc("excess"), "term"], top_n, "rank"
    )
