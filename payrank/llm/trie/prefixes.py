"""Compute a 128-bit digest of every conversation prefix without shuffling any text.

Each turn is hashed together with its depth, and a prefix's digest is the XOR of those hashes
(Zobrist, 1970). XOR is associative, so a skewed conversation, say one with a third of all turns,
is split into chunks, and only the chunk totals are scanned sequentially.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrank.operators.ordering import with_row_number
from payrank.workspace import Store

TURNS_PER_CHUNK = 65_536

DIGEST_COLUMNS = ["high", "low"]

_TURN_ORDER = ["turn", *DIGEST_COLUMNS]


def compute_prefix_digests(
    turns: DataFrame, turns_per_chunk: int, store: Store
) -> DataFrame:
    """Return each turn's `conv_id`, `depth`, prefix digest, `n_bytes`, `bytes_so_far` and `is_last`."""
    role, text = (f"ifnull(string({name}), '')" for name in ("role", "text"))
    hashed = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        *(
            f"xxhash64('{column}', {role}, {text}) AS {column}"
            for column in DIGEST_COLUMNS
        ),
        f"bigint(octet_length({text})) AS n_bytes",
    )
    hashed = store(hashed)
    long_convs = store(
        hashed.groupBy("conv_id").count().filter(F.col("count") > turns_per_chunk)
    )
    short_conv_prefixes = _compute_chunk_prefixes(
        hashed.join(long_convs, "conv_id", "left_anti").selectExpr("*", "0L piece")
    )
    if long_convs.isEmpty():
        return short_conv_prefixes.drop("piece")
    chunks = _split_into_chunks(
        hashed.join(long_convs, "conv_id", "left_semi"), turns_per_chunk, store
    )
    return short_conv_prefixes.drop("piece").unionByName(
        _add_chunk_offsets(store(_compute_chunk_prefixes(chunks)), store)
    )


def _split_into_chunks(
    turns: DataFrame, turns_per_chunk: int, store: Store
) -> DataFrame:
    """Add the chunk id `piece`: the number of turns that precede the chunk in its conversation."""
    # A materialized row id breaks ties, so range partitioning can split even duplicates of one turn.
    with_row_id = store(turns.withColumn("place", F.monotonically_increasing_id()))
    numbered = with_row_number(
        with_row_id, ["conv_id", *_TURN_ORDER, "place"], "position", store
    )
    first_positions = store(
        numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    chunk_expr = (
        f"(position - first) DIV {turns_per_chunk} * {turns_per_chunk} AS piece"
    )
    return numbered.join(first_positions, "conv_id").selectExpr(
        *turns.columns, chunk_expr
    )


def _compute_chunk_prefixes(turns: DataFrame) -> DataFrame:
    """Compute digests, cumulative bytes and `is_last` within each chunk. Only `depth` is absolute."""
    turn_window = Window.partitionBy("conv_id", "piece").orderBy(_TURN_ORDER)
    with_depth = turns.withColumn(
        "depth", F.col("piece") + F.row_number().over(turn_window)
    )
    depth_window = Window.partitionBy("conv_id", "piece").orderBy("depth")
    cumulative_window = depth_window.rowsBetween(Window.unboundedPreceding, 0)
    return with_depth.select(
        "conv_id",
        "piece",
        "depth",
        *(
            F.bit_xor(F.xxhash64("depth", column)).over(cumulative_window).alias(column)
            for column in DIGEST_COLUMNS
        ),
        "n_bytes",
        F.sum("n_bytes").over(cumulative_window).alias("bytes_so_far"),
        F.lead("depth").over(depth_window).isNull().alias("is_last"),
    )


def _add_chunk_offsets(chunks: DataFrame, store: Store) -> DataFrame:
    """Combine each chunk's digests and byte counts with the totals of its conversation's earlier chunks."""
    chunk_window = Window.partitionBy("conv_id").orderBy("piece")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.filter("is_last").select(
        "conv_id",
        "piece",
        *(
            F.bit_xor(column).over(preceding_window).alias(f"{column}_before")
            for column in DIGEST_COLUMNS
        ),
        F.sum("bytes_so_far").over(preceding_window).alias("bytes_before"),
        F.lead("piece").over(chunk_window).isNull().alias("is_last_piece"),
    )
    return chunks.join(store(offsets.fillna(0)), ["conv_id", "piece"]).selectExpr(
        "conv_id",
        "depth",
        *(f"{column} ^ {column}_before AS {column}" for column in DIGEST_COLUMNS),
        "n_bytes",
        "bytes_so_far + bytes_before AS bytes_so_far",
        "is_last AND is_last_piece AS is_last",
    )
