"""Checksum the conversation ids that end at each node, for comparing groups of duplicates."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.trie.nodes import PrefixTrie
from payrank.workspace import stored

# Ids that differ only in this many low-order bits are serialized in the same chunk.
CHUNK_BITS = 14

_NODE_KEYS = ["conv_id", "depth"]
_NODES_PER_BATCH = 10_000


def with_ends_checksum(trie: PrefixTrie) -> DataFrame:
    """Add `ends_sha256` to each node: the hash of the sorted, comma-separated ids that end there.

    Nodes with at most one such id need no shuffle. For the rest, ids are sorted and serialized in
    parallel chunks. SHA-256 is sequential, so a single task then hashes a node's chunks in order.
    """
    simple_nodes = trie.nodes.filter("n_ends <= 1")
    multi_end_nodes = stored(trie.nodes.filter("n_ends > 1"))
    chunk = F.shiftright("member", CHUNK_BITS).alias("chunk")
    ids = F.expr("binary(array_join(sort_array(collect_list(member)), ',')) AS ids")
    chunks = (
        trie.ends.join(multi_end_nodes, _NODE_KEYS, "left_semi")
        .groupBy(*_NODE_KEYS, chunk)
        .agg(ids)
    )
    sorted_chunks = chunks.repartition(*_NODE_KEYS).sortWithinPartitions(
        *_NODE_KEYS, "chunk"
    )
    checksums = sorted_chunks.mapInArrow(
        _hash_chunks, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    hashed_simple_nodes = simple_nodes.selectExpr(
        "*", "sha2(ifnull(string(first_end), ''), 256) AS ends_sha256"
    )
    return hashed_simple_nodes.unionByName(multi_end_nodes.join(checksums, _NODE_KEYS))


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_checksums() -> Iterator[dict]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for node_key, node_chunks in groupby(
            chunks, lambda chunk: {name: chunk[name] for name in _NODE_KEYS}
        ):
            hasher = hashlib.sha256(next(node_chunks)["ids"])
            for chunk in node_chunks:
                hasher.update(b"," + chunk["ids"])
            yield node_key | {"ends_sha256": hasher.hexdigest()}

    checksums = iter_checksums()
    while rows := list(islice(checksums, _NODES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)
