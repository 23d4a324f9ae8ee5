import random
from fractions import Fraction

import numpy as np
import pytest

from payrank.llm.minhash import stars
from payrank.llm.minhash.dedup import drop_minhash_duplicates, find_minhash_groups
from payrank.llm.minhash.signatures import (
    Banding,
    OnePermutationHasher,
    with_lsh_buckets,
)
from payrank.llm.queries import MINHASH_DUPLICATES_SQL, minhash_duplicates
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.components import connected_components
from payrank.workspace import stored
from tests.llm.support import (
    run_duckdb_query,
    documents,
    mutate_text,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_tuples,
)
from tests.llm.test_similarity import (
    brute_force_similarity_groups,
    make_near_duplicate_rows,
)

THRESHOLD = Fraction(85, 100)


def expected(rows, threshold=THRESHOLD, shingle_size=3):
    groups = brute_force_similarity_groups(rows, threshold, shingle_size)
    return sort_rows(
        (doc_id, size, group_id, doc_id == group_id)
        for doc_id, size, group_id, _ in groups
    )


@pytest.mark.parametrize("size", [3, 12, 90, 3_000])
def test_signature_match_rate_estimates_jaccard_even_with_sparse_bins(size):
    hasher = OnePermutationHasher(128)
    rng = np.random.default_rng(size)
    match_rates = []
    for _ in range(300):
        hashes = rng.integers(-(2**63), 2**63, size)
        left = np.sort(hashes[: 2 * size // 3])
        right = np.sort(hashes[size // 3 :])
        assert set(hasher.signature(left)) <= set(left)
        match_rates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert np.mean(match_rates) == pytest.approx(1 / 3, abs=0.015)
    # Densifying from the next non-empty bin would give small sets several times this spread.
    assert np.std(match_rates) < 1.5 * (2 / 9 / 128) ** 0.5


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.85, 0.99, 1.0])
def test_banding_bounds_false_negative_rate(similarity):
    bands, rows = Banding.for_similarity(similarity, 1e-6)
    assert (1 - similarity**rows) ** bands <= 1e-6 and bands <= 48


@pytest.mark.parametrize(
    ("threshold", "width", "load"),
    [(THRESHOLD, 3, 20_000), (Fraction(3, 5), 5, 500_000)],
)
def test_groups_match_brute_force(spark, threshold, width, load):
    boundary_texts = [
        " ".join(f"t{i}" for i in range(n_words)) for n_words in (19, 22, 26)
    ]
    rows = make_near_duplicate_rows() + list(enumerate(boundary_texts, start=7_000))

    result = find_minhash_groups(
        documents(spark, rows), float(threshold), width, block_load=load
    )

    assert collect_tuples(result) == expected(rows, threshold, width)


def test_candidate_edge_count_is_linear_in_cluster_size(spark):
    rows = [(i, mutate_text(random_text("crowd", 300), i, 2)) for i in range(2_000)]
    bucketed_df = with_lsh_buckets(
        documents(spark, rows), 3, Banding.for_similarity(0.85, 1e-6)
    )

    edges_df = stars.build_star_edges(
        stored(bucketed_df.withColumnRenamed("doc_id", "set_id")), stored
    )

    assert len(rows) - 1 <= edges_df.count() < 10 * len(rows)


def test_links_members_similar_to_each_other_but_not_to_centre(spark):
    sets = [
        (0, range(100)),
        (1, range(5, 105)),
        (2, range(12, 112)),
        (3, range(60, 160)),
    ]
    sets += [(4, range(62, 162)), (5, range(30, 130))]
    rows = [(set_id, list(shingles)) for set_id, shingles in sets]
    sets_df = create_literal_table(spark, rows, "set_id long, shingles array<long>")
    edges_df = spark.range(1, 6).selectExpr(
        "0L AS centre", "id AS set_id", "id % 2 AS lot"
    )
    compared_df = stored(stars.compare_with_centres(edges_df, sets_df, THRESHOLD))
    links_df = compared_df.filter("is_link").selectExpr(
        "set_id AS node", "centre AS other"
    )
    components_df = connected_components(links_df)

    member_edges_df = stars.find_member_edges(
        compared_df, components_df, THRESHOLD, 2_000, stored
    )

    assert collect_tuples(components_df) == [(1, 0)]
    assert collect_tuples(
        connected_components(member_edges_df.union(components_df))
    ) == [(1, 0), (2, 0), (4, 3)]


def test_pages_sharing_only_a_template_are_not_compared_pairwise(spark, monkeypatch):
    candidate_counts = []
    original_fn = stars.open_meetings

    def counting_spy(*args):
        candidate_counts.append((candidates_df := original_fn(*args)).count())
        return candidates_df

    monkeypatch.setattr(stars, "open_meetings", counting_spy)
    rows = [
        (i, f"{random_text('template', 200)} {random_text(i, 30, 10**9)}")
        for i in range(600)
    ]
    rows.append((600, mutate_text(rows[7][1], 1, 1)))
    random.Random(1).shuffle(rows)

    result = find_minhash_groups(documents(spark, rows), block_load=20_000)

    assert collect_tuples(result.filter("NOT kept"), "doc_id", "component_id") == [
        (600, 7)
    ]
    assert sum(candidate_counts) < 6 * len(rows)


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (3, random_text(1, 200)),
        (1, mutate_text(random_text(1, 200), 1, 1)),
        (2, random_text(2, 200)),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)

    deduped_df = drop_minhash_duplicates(docs_df)

    deduped_rows = collect_tuples(deduped_df)
    assert deduped_df.columns == docs_df.columns and set(deduped_rows) <= set(
        collect_tuples(docs_df)
    )
    assert sorted(row[0] for row in deduped_rows) == [1, 2, *range(9001, 9008)]


def test_empty_input_returns_no_rows(spark):
    assert find_minhash_groups(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, dataset):
    data_dir = dataset("sf0.01").path
    assert collect_tuples(minhash_duplicates(spark, data_dir)) == run_duckdb_query(
        MINHASH_DUPLICATES_SQL, data_dir
    )
