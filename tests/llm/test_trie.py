"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from payrank.llm.tables import CONVERSATIONS
from payrank.llm.trie import checksums
from payrank.llm.trie.count_min import CountMin
from payrank.llm.trie.nodes import IN_DOUBT, build_prefix_trie, classify_prefixes
from payrank.llm.trie.prefixes import compute_prefix_digests
from payrank.operators.small_tables import create_literal_table
from payrank.workspace import stored
from tests.llm.support import sort_rows, collect_tuples

CONFLICTING_COLUMNS = "depth high low piece place n_bytes count position fork".split()


def create_turns_df(spark, rows):
    df = create_literal_table(spark, rows, CONVERSATIONS.ddl)
    return df.selectExpr(
        "*", *(f"'junk' AS {name}" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def flatten_conversations(conversations):
    return [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def brute_force_trie(conversations):
    """Compute the expected trie rows with a recursive depth-first traversal."""
    rows = []

    def visit(conv_ids, depth, parent):
        branches = defaultdict(list)
        ending_ids = [cid for cid in conv_ids if len(conversations[cid]) == depth]
        for cid in conv_ids:
            if cid not in ending_ids:
                branches[conversations[cid][depth]].append(cid)
        child_stats = [
            visit(branch, depth + 1, conv_ids[0]) for branch in branches.values()
        ]
        turn_bytes = (
            len(conversations[conv_ids[0]][depth - 1][1].encode()) if depth else 0
        )
        num_leaves = sum(num_leaves for num_leaves, _ in child_stats) or 1
        saved_bytes = sum(
            saved_bytes for _, saved_bytes in child_stats
        ) + turn_bytes * (len(conv_ids) - 1)
        checksum = hashlib.sha256(",".join(map(str, ending_ids)).encode()).hexdigest()
        node_stats = len(conv_ids), len(branches), num_leaves, saved_bytes
        ending_stats = len(ending_ids), min(ending_ids, default=None), checksum
        rows.append((conv_ids[0], depth, parent, *node_stats, *ending_stats))
        return num_leaves, saved_bytes

    visit(sorted(conversations), 0, None)
    return sort_rows(rows)


def make_branching_conversations():
    """Generate conversations with few distinct turns.

    Includes many duplicates, conversations that are prefixes of others, and empty conversations.
    """
    rng = random.Random(3)
    turns = [("me", "a"), ("me", "é😀"), ("bot", "a"), ("", ""), ("m", "ea")]
    conversations = [
        rng.choices(turns, [6, 2, 1, 1, 1], k=rng.randrange(9)) for _ in range(400)
    ]
    conversations += [[("me", "hi"), ("bot", "hello")]] * 200
    conversations += [
        [("me", "hi"), ("bot", str(i)), ("me", "bye")] for i in range(100)
    ]
    conversations += [[("me", "again")] * length for length in (70, 70, 45, 71)]
    return dict(
        zip(rng.sample(range(-500, 2**40, 2**29), len(conversations)), conversations)
    )


@pytest.mark.parametrize(
    ("sketch_bytes", "piece_turns"), [(2**20, 1_000), (300, 4), (0, 64)]
)
def test_trie_matches_brute_force_for_any_sketch_size(
    spark, monkeypatch, sketch_bytes, piece_turns
):
    monkeypatch.setattr(checksums, "CHUNK_BITS", 33)
    conversations = make_branching_conversations()
    ids_df = create_literal_table(
        spark,
        [(cid,) for cid in [*conversations, *conversations, None]],
        "conv_id bigint",
    )

    trie = build_prefix_trie(
        create_turns_df(spark, flatten_conversations(conversations)),
        ids_df,
        sketch_bytes,
        piece_turns,
    )

    assert collect_tuples(checksums.with_ends_checksum(trie)) == brute_force_trie(
        conversations
    )
    assert collect_tuples(trie.ends) == sort_rows(
        (
            cid,
            min(
                other
                for other in conversations
                if conversations[other][: len(turns)] == turns
            ),
            len(turns),
        )
        for cid, turns in conversations.items()
    )


def test_sketch_flags_all_shared_prefixes_with_few_false_positives(spark):
    conversations = {
        i: [("me", "hi"), ("bot", str(i // 2)), *[("me", str(i))] * 8]
        for i in range(2_000)
    }
    prefixes_df = stored(
        compute_prefix_digests(
            create_turns_df(spark, flatten_conversations(conversations)), 100, stored
        )
    )

    classified_df = classify_prefixes(
        prefixes_df, CountMin.of(prefixes_df, prefixes_df.count())
    )

    flagged_counts = Counter(
        depth
        for (depth,) in collect_tuples(
            classified_df.filter(f"place = {IN_DOUBT}"), "depth"
        )
    )
    assert (
        flagged_counts.pop(1) == flagged_counts.pop(2) == 2_000
        and flagged_counts.total() < 100
    )


def test_multi_page_sketch_respects_max_bytes(spark):
    digests_df = spark.range(450_000).selectExpr("least(id, 400000 + id % 9) AS n")
    digests_df = digests_df.select(
        "n", F.xxhash64("n").alias("high"), F.xxhash64("n", "n").alias("low")
    )

    sketch = CountMin.of(digests_df, 450_000, max_bytes=2**18)

    (batch,) = digests_df.toArrow().combine_chunks().to_batches()
    is_unique = sketch.proves_single(batch)
    is_shared = batch["n"].to_numpy() >= 400_000
    assert not is_unique[is_shared].any() and is_unique[~is_shared].mean() > 0.45
    assert sketch.repeated.nbytes == 2**18


def test_handles_null_duplicate_and_oversized_turns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 5, "me", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "me", long_text),
    ]
    rows += [(3, 0, "me", "a"), (3, 0, "me", "a"), (None, 0, "me", "nameless")]
    conversations = {
        1: [("", ""), ("me", long_text)],
        2: [("", ""), ("me", long_text)],
        3: [("me", "a")] * 2,
    }
    rows += [(4, 7, "me", "x"), (4, 7, "me", "y"), (5, 1, "me", "y"), (5, 1, "me", "x")]
    conversations |= dict.fromkeys((4, 5), [("me", "x"), ("me", "y")])

    trie = build_prefix_trie(create_turns_df(spark, rows))

    assert collect_tuples(checksums.with_ends_checksum(trie)) == brute_force_trie(
        conversations
    )


def test_empty_turns_produce_at_most_a_root_node(spark):
    assert checksums.with_ends_checksum(
        build_prefix_trie(create_turns_df(spark, []))
    ).isEmpty()
    trie = build_prefix_trie(create_turns_df(spark, []), spark.range(2).toDF("conv_id"))
    assert collect_tuples(checksums.with_ends_checksum(trie)) == brute_force_trie(
        {0: [], 1: []}
    )
