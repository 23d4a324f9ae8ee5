import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from payrank.llm.queries import near_duplicate_groups
from payrank.llm.similarity import join, voronoi
from payrank.llm.similarity.join import drop_near_duplicates, jaccard_join
from payrank.llm.similarity.loners import find_singletons
from tests.llm.support import (
    documents,
    mutate_text,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_tuples,
)

JACCARD_THRESHOLD = Fraction(4, 5)


def is_link(left, right, threshold):
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def brute_force_similarity_groups(rows, threshold=JACCARD_THRESHOLD, shingle_size=5):
    texts = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[i : i + shingle_size]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if is_link(shingles[left], shingles[right], threshold):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    )


def make_near_duplicate_rows():
    """Build exact- and near-duplicate clusters, a long chain, a shared passage and a pair at Jaccard 0.8."""
    texts = [random_text(i, 1 + 3 * i) for i in range(60)]
    texts += [mutate_text(random_text("crowd", 120), i, i % 6) for i in range(250)]
    texts += [
        random_text("copies", 50),
        random_text("copies", 50).upper().replace(" ", "\n "),
    ] * 30
    texts += [
        f"{random_text('passage', 80)} {random_text(f'rest{i}', i)}" for i in range(60)
    ]
    chain_words = random_text("chain", 700, vocabulary=10**6).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 600, 10)]
    texts += [" ".join(map(str, range(n_words))) for n_words in (11, 12, 14)] + [
        "a b",
        "A  B",
        "b a",
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts, start=-5), *edge_case_rows()]


@pytest.mark.parametrize(
    ("threshold", "width", "load"),
    [(JACCARD_THRESHOLD, 5, 40_000), (Fraction(1, 2), 3, 500_000)],
)
def test_groups_and_link_counts_match_brute_force(spark, threshold, width, load):
    rows = make_near_duplicate_rows()
    result = jaccard_join(
        documents(spark, rows), float(threshold), width, load, count_links=True
    )
    assert collect_tuples(result) == brute_force_similarity_groups(
        rows, threshold, width
    )


def test_splitting_large_clusters_into_small_blocks_preserves_groups(spark):
    rows = make_near_duplicate_rows()
    result = jaccard_join(documents(spark, rows), district_load=8_000)
    assert collect_tuples(result) == sort_rows(
        row[:3] for row in brute_force_similarity_groups(rows)
    )


@pytest.mark.parametrize("copies", [400, 4_000])
def test_shuffled_set_count_is_linear_in_cluster_size(spark, monkeypatch, copies):
    shuffled_counts = []
    original_fn = join._join_districts

    def counting_spy(assignments_df, threshold):
        shuffled_counts.append(assignments_df.count())
        return original_fn(assignments_df, threshold)

    monkeypatch.setattr(join, "_join_districts", counting_spy)
    template = random_text("template", 300, 10**6)
    docs_df = documents(
        spark, [(i, mutate_text(template, i, 1)) for i in range(copies)]
    )

    result = jaccard_join(docs_df, district_load=50_000)

    assert collect_tuples(result, "component_id") == [(0,)] * copies
    assert sum(shuffled_counts) <= 6 * copies


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def make_overlapping_range_sets(seed):
    """Build overlapping integer ranges, so distances vary widely and many sets lie near region boundaries."""
    rng = random.Random(seed)
    starts = [rng.randrange(150) for _ in range(220)]
    return [set(range(start, start + rng.randint(20, 50))) for start in starts]


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("threshold", [JACCARD_THRESHOLD, Fraction(9, 10), Fraction(1)])
def test_voronoi_regions_find_every_pair_exactly_once(seed, threshold):
    sets = make_overlapping_range_sets(seed)
    no_prior_partitions = pa.array([[]] * len(sets), pa.list_(pa.int64()))

    batches = list(
        voronoi.find_similar_pairs(
            pa.array(map(list, sets)), no_prior_partitions, threshold
        )
    )

    actual_pairs = [(left, right) for batch in batches for left, right in zip(*batch)]
    all_pairs = combinations(range(len(sets)), 2)
    assert sorted(actual_pairs) == [
        (i, j) for i, j in all_pairs if is_link(sets[i], sets[j], threshold)
    ]
    assert len(batches) > 4


def test_split_assigns_one_primary_region_per_set_and_replicates_only_some():
    sets = pa.array(map(list, make_overlapping_range_sets(0)))
    root_region = voronoi.Region(
        np.arange(len(sets)), np.zeros(len(sets), np.int64), 0.5
    )

    subregions = voronoi.split(root_region, sets, reach=0.2)

    primary_members = np.concatenate(
        [region.members[region.visits == 0] for region in subregions]
    )
    assert sorted(primary_members) == list(root_region.members)
    assert 0 < sum(region.visits.sum() for region in subregions) < len(sets)


def test_documents_sharing_only_a_passage_are_singletons(spark):
    rows = [
        (i, f"{random_text('passage', 30)} {random_text(i, 300, 10**6)}")
        for i in range(50)
    ]
    rows += [(50, mutate_text(rows[0][1], 1, 2))]
    singletons_df = find_singletons(
        documents(spark, rows).select("doc_id", "text"), 5, JACCARD_THRESHOLD
    )
    assert {row.doc_id for row in singletons_df.collect()} == set(range(1, 50))


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (3, random_text(1, 200)),
        (1, mutate_text(random_text(1, 200), 1, 1)),
        (2, random_text(2, 200)),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)

    deduped_df = drop_near_duplicates(docs_df)

    deduped_rows = collect_tuples(deduped_df)
    assert deduped_df.columns == docs_df.columns and set(deduped_rows) <= set(
        collect_tuples(docs_df)
    )
    assert sorted(row[0] for row in deduped_rows) == [1, 2, *range(9001, 9008)]
