"""Distances between all sources of a language, from run-length columns of their shares.

The vocabulary is put in an order in which equal counts stand together (Lemire and Kaser, 2011) and
cut into pages. A source has one column per page, in which all the terms that it never uses come to
a few runs. A task compares two blocks of sources on one page, so its memory depends neither on the
vocabulary nor on the number of sources.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.divergence.runs import Runs, encode_runs, compute_rle_l1_distances
from payrank.llm.divergence.terms import GROUP_KEYS, TermFrequencies
from payrank.llm.ragged import flatten
from payrank.operators.ordering import top_n_per_group, with_row_number
from payrank.workspace import Store

TERMS_PER_PAGE = 16_384
SOURCES_PER_BLOCK = 64

# Terms are ordered by their counts in this many of a language's largest sources.
MAX_SORT_SOURCES = 32

_RLE_SCHEMA = "struct<ends: array<bigint>, values: array<bigint>>"


def reorder_vocabulary(shares: TermFrequencies, store: Store) -> DataFrame:
    """Each `lang` and `term` with its `place`, from 0.

    Terms are sorted by their count in one source after the other. Smaller sources come first, as
    they have the fewest different counts and so leave the longest stretches to those after them.
    The counts are written as one short text, since a sample of the sort keys goes to the driver.
    """
    by_size = [F.desc("total"), "source"]
    largest = store(top_n_per_group(shares.groups, ["lang"], by_size, MAX_SORT_SOURCES))
    cell = f"concat(lpad(position, {len(str(MAX_SORT_SOURCES))}, '0'), hex(count))"
    counts = F.expr(
        f"array_join(sort_array(collect_list({cell}), false), ',') AS counts"
    )
    profiles = (
        shares.cells.join(largest, GROUP_KEYS).groupBy("lang", "term").agg(counts)
    )
    terms = store(
        shares.vocabulary.drop("share").join(profiles, ["lang", "term"], "left")
    )
    numbered = with_row_number(terms, ["lang", "counts", "term"], "position", store)
    firsts = store(numbered.groupBy("lang").agg(F.min("position").alias("first")))
    return numbered.join(firsts, "lang").selectExpr(
        "lang", "term", "position - first AS place"
    )


def run_length_encode_columns(
    shares: TermFrequencies, places: DataFrame, page_terms: int
) -> DataFrame:
    """Per group and `page`, the `ends` and `values` of its runs. Every group has a page."""

    @F.arrow_udf(_RLE_SCHEMA)
    def encoded(cells: pa.Array, unused: pa.Array, lengths: pa.Array) -> pa.Array:
        runs = []
        for own, share, length in zip(cells, unused.to_pylist(), lengths.to_pylist()):
            column, (offsets, used) = np.full(length, share), own.values.flatten()
            column[offsets.to_numpy()] = used.to_numpy()
            runs.append(encode_runs(column))
        return pa.StructArray.from_arrays(
            list(map(pa.array, zip(*runs))), ["ends", "values"]
        )

    placed = shares.cells.join(places, ["lang", "term"])
    used = placed.groupBy(*GROUP_KEYS, F.expr(f"place DIV {page_terms} AS page")).agg(
        F.expr(f"collect_list(struct(place % {page_terms}, share)) AS cells")
    )
    every_page = (
        f"explode(sequence(0L, greatest(n_terms - 1, 0) DIV {page_terms})) AS page"
    )
    pages = shares.groups.selectExpr("*", every_page).join(
        used, [*GROUP_KEYS, "page"], "left"
    )
    length = F.expr(f"least(n_terms - page * {page_terms}, {page_terms})")
    runs = encoded(F.coalesce("cells", F.array()), "unused", length).alias("runs")
    return pages.select(*GROUP_KEYS, "page", runs).select(*GROUP_KEYS, "page", "runs.*")


def compute_pairwise_distances(
    columns: DataFrame, groups: DataFrame, block_sources: int, store: Store
) -> DataFrame:
    """The `distance` of each `source` and `other` of a `lang`, in one of the two directions."""
    sizes = store(
        groups.groupBy("lang").agg(F.expr(f"ceil(count(*) / {block_sources}) blocks"))
    )
    dealt = columns.join(sizes, "lang").selectExpr(
        *columns.columns,
        "pmod(xxhash64(source), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS partner",
    )
    tiles = dealt.selectExpr(
        "*", "least(block, partner) low", "greatest(block, partner) high"
    )
    ddl = "lang string, source string, other string, distance bigint"
    on_pages = tiles.groupBy("lang", "page", "low", "high").applyInArrow(
        _compute_tile_distances, ddl
    )
    return on_pages.groupBy(*GROUP_KEYS, "other").agg(
        F.sum("distance").alias("distance")
    )


def _compute_tile_distances(rows: pa.Table) -> pa.Table:
    """Each source against the later ones of the block that it has come to meet."""
    rows = rows.sort_by("source")
    runs = Runs(flatten(rows["ends"])[0], *flatten(rows["values"]))
    meets = np.triu(rows["partner"].to_numpy()[:, None] == rows["block"].to_numpy(), 1)
    distances = np.zeros(meets.shape, np.int64)
    for own in np.flatnonzero(meets.any(axis=1)):
        (others,) = meets[own].nonzero()
        distances[own, others] = compute_rle_l1_distances(
            runs.take(np.array([own])), runs.take(others)
        )
    one, other = meets.nonzero()
    pairs = (
        rows.select(GROUP_KEYS)
        .take(one)
        .append_column("other", rows["source"].take(other))
    )
    return pairs.append_column("distance", pa.array(distances[meets]))
