"""Format preference pairs as a shared prompt and two completions, using only the DataFrame API."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.errors import InputError
from payrank.operators.joins import join_lookup
from payrank.operators.ordering import with_row_number
from payrank.workspace import materialize_with_metrics, stored

# Longer conversations are split into parts of this many turns to compare and render in parallel.
TURNS_PER_PART = 256

# Size limit for a pair reassembled from parts, since it must fit in a single row.
MAX_PAIR_BYTES = 2**27

_SIDES = ("chosen", "rejected")
_MASK_ACCUMULATOR_SCHEMA = (
    "struct<reached: bigint, spans: array<struct<start: bigint, end: bigint>>>"
)


class ChatTemplate(NamedTuple):
    """Turn delimiters (ChatML by default) and the role that the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.end_of_turn))

    def render(self, turns: Column) -> Column:
        rendered = F.transform(
            turns, lambda turn: F.concat(self.header(turn), self.body(turn))
        )
        return F.array_join(rendered, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the character spans of the trained role's turn bodies in the rendered text."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["reached"] + F.length(self.header(turn))
            end = start + F.length(self.body(turn))
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(end.alias("reached"), spans.alias("spans"))

        initial = F.struct(F.lit(0), F.array()).cast(_MASK_ACCUMULATOR_SCHEMA)
        return F.aggregate(turns, initial, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    max_pair_bytes: int = MAX_PAIR_BYTES,
) -> DataFrame:
    """Build one training example per `conv_id` from two tables of `turn`, `role` and `text`.

    `prompt` is the longest common prefix of turns, compared on role and text, and `n_prompt_turns`
    is its length. `chosen` and `rejected` hold the remaining turns of each side. `chosen_mask` and
    `rejected_mask` list the spans that the loss applies to. `is_trainable` is true if both masks
    are non-empty, so it is false for identical or unpaired conversations.

    Each pair is one row regardless of length; `turns_per_part` only controls parallelism. If a
    pair's parts total more than `max_pair_bytes`, an `InputError` naming the pair is raised before
    they are merged.

    Turn numbers are only used for ordering, so they may have gaps and differ between the sides.
    Duplicate rows are dropped. Ties on turn number are broken by role and text, and null turn
    numbers sort last. A null role or text is treated as an empty string, and rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty inputs return no rows.
    """
    turns = _prepare_turns(chosen, "chosen").union(_prepare_turns(rejected, "rejected"))
    turn_counts = turns.groupBy("key", "side").count()
    long_keys = turn_counts.filter(f"count > {turns_per_part}").select("key").distinct()
    long_keys, metrics = materialize_with_metrics(long_keys, stored, pairs=F.count("*"))
    short_pairs = _collect_turns(turns.join(long_keys, "key", "left_anti"), "conv_id")
    single_part_pairs = short_pairs.selectExpr("*", "0L AS part", "false AS has_forked")
    examples = _render_parts(single_part_pairs, template).drop("part")
    if metrics["pairs"]:
        parts = _split_into_parts(
            turns.join(long_keys, "key", "left_semi"), turns_per_part
        )
        examples = examples.unionByName(
            _joined(stored(_render_parts(parts, template)), max_pair_bytes)
        )
    has_chosen, has_rejected = (F.size(f"{side}_mask") > 0 for side in _SIDES)
    return examples.withColumn("is_trainable", has_chosen & has_rejected)


def _joined(parts: DataFrame, max_pair_bytes: int) -> DataFrame:
    """Merge each pair's rendered parts into one row, shifting mask offsets to match."""
    text_columns = ("prompt", *_SIDES)
    total_bytes = F.sum(
        sum(F.octet_length(name).cast("bigint") for name in text_columns)
    ).alias("size")
    if (
        oversized_pair := parts.groupBy("conv_id")
        .agg(total_bytes)
        .filter(f"size > {max_pair_bytes}")
        .first()
    ):
        raise InputError(
            f"the {oversized_pair.size} bytes of pair {oversized_pair.conv_id} do not fit in a row"
        )

    def build_mask_expr(side: str) -> str:
        shift_span = "span -> (span.start + so_far.reached AS start, span.end + so_far.reached AS end)"
        return f"""aggregate(
            parts,
            CAST((0, array()) AS {_MASK_ACCUMULATOR_SCHEMA}),
            (so_far, part) -> (
                so_far.reached + length(part.{side}) AS reached,
                concat(so_far.spans, transform(part.{side}_mask, {shift_span})) AS spans)
        ).spans AS {side}_mask"""

    part_struct = F.struct("part", *text_columns, *(f"{side}_mask" for side in _SIDES))
    pairs = parts.groupBy("conv_id").agg(
        F.expr("int(sum(n_prompt_turns)) AS n_prompt_turns"),
        F.sort_array(F.collect_list(part_struct)).alias("parts"),
    )
    concat_exprs = (f"array_join(parts.{name}, '') AS {name}" for name in text_columns)
    return pairs.selectExpr(
        "conv_id", "n_prompt_turns", *concat_exprs, *map(build_mask_expr, _SIDES)
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each part's portion of the prompt and both completions, with their loss masks."""
    turn_matches = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1
    )
    parts = parts.withColumn(
        "n_prompt_turns", F.when(F.col("has_forked"), 0).otherwise(prefix_length)
    )
    completions = {
        side: F.expr(f"slice({side}, n_prompt_turns + 1, size({side}))")
        for side in _SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, "n_prompt_turns")).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_spans(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _prepare_turns(df: DataFrame, side: str) -> DataFrame:
    """Normalize one side's turns and add a non-null conversation join `key`."""
    text_exprs = (f"ifnull(string({name}), '') AS {name}" for name in ("role", "text"))
    key_expr = "ifnull(concat('0', string(conv_id)), '1') AS key"
    return df.selectExpr(
        key_expr, "conv_id", "bigint(turn) AS turn", *text_exprs, f"'{side}' AS side"
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return both sides of each `part`, with `has_forked` set if they diverge in an earlier part."""
    order_by = ["key", "side", F.asc_nulls_last("turn"), "role", "text"]
    numbered = with_row_number(turns.distinct(), order_by, "position")
    offset_exprs = (
        f"min(IF(side = '{side}', position, NULL)) AS first_{side}" for side in _SIDES
    )
    with_offsets = join_lookup(
        numbered, numbered.groupBy("key").agg(*map(F.expr, offset_exprs)), "key"
    )
    turn_index_expr = "position - IF(side = 'chosen', first_chosen, first_rejected)"
    with_part_ids = with_offsets.withColumn(
        "part", F.expr(f"({turn_index_expr}) DIV {turns_per_part}")
    )
    parts = join_lookup(
        _collect_turns(with_part_ids, "key", "conv_id", "part"),
        _find_first_divergent_parts(with_part_ids),
        "key",
    )
    has_forked_expr = "ifnull(fork_part < part, false) AS has_forked"
    return parts.selectExpr("key", "conv_id", "part", *_SIDES, has_forked_expr)


def _collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and collect each side's distinct turns into an ordered role/text array."""

    def collect_sorted_turns(side: str) -> Column:
        side_turn = F.when(
            F.col("side") == side, F.expr("struct(turn IS NULL, turn, role, text)")
        )
        return F.transform(
            F.sort_array(F.collect_set(side_turn)),
            lambda turn: F.struct(
                turn["role"].alias("role"), turn["text"].alias("text")
            ),
        )

    return turns.groupBy(*keys).agg(
        *(collect_sorted_turns(side).alias(side) for side in _SIDES)
    )


def _find_first_divergent_parts(turns: DataFrame) -> DataFrame:
    """Find the first part in which each conversation's sides differ, comparing texts by hash."""
    parts = _collect_turns(
        turns.withColumn("text", F.unhex(F.md5("text"))), "key", "part"
    )
    divergent_parts = parts.filter("chosen <> rejected").groupBy("key")
    return divergent_parts.agg(F.min("part").alias("fork_part"))
