"""All chat turns in this file are synthetic."""

import random
from os.path import commonprefix

import pytest

from payrank.errors import InputError
from payrank.llm.preferences import ChatTemplate, format_preferences
from payrank.llm.tables import CONVERSATIONS
from payrank.operators.small_tables import create_literal_table
from tests.llm.support import sort_rows, collect_tuples

SIMPLE_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn=".", trained_role="bot"
)


def turns(spark, rows):
    df = create_literal_table(spark, rows, CONVERSATIONS.ddl)
    return df.selectExpr("*", "1 AS side", "2 AS part", "3 AS chosen", "4 AS prompt")


def test_renders_prompt_once_and_trains_only_on_assistant_replies(spark):
    prompt_turns = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [*prompt_turns, (1, 3, "assistant", "4"), (1, 4, "user", "Thanks")]
    rejected = [*prompt_turns, (1, 3, "assistant", "5")]

    result = format_preferences(turns(spark, chosen), turns(spark, rejected))

    (row,) = result.collect()
    assert row.n_prompt_turns == 3 and row.is_trainable
    assert row.prompt.endswith("Hello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n")
    assert row.rejected == "<|im_start|>assistant\n5<|im_end|>\n"
    assert [row.chosen[start:end] for start, end in row.chosen_mask] == [
        "4<|im_end|>\n"
    ]
    physical_plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "Arrow" not in physical_plan


@pytest.mark.parametrize("turns_per_part", [256, 3])
def test_merged_parts_match_brute_force(spark, turns_per_part):
    rng = random.Random(1)

    def make_random_turns():
        return [
            (rng.choice(["me", "bot"]), rng.choice("aé"))
            for _ in range(rng.randrange(8))
        ]

    def render(conversation):
        return "".join(f"[{role}]{text}." for role, text in conversation)

    def to_dataframe(conversations):
        rows = [
            (conv_id, i, *turn)
            for conv_id, conv in enumerate(conversations)
            for i, turn in enumerate(conv)
        ]
        return turns(spark, rows)

    prefixes = [[("me", ""), *make_random_turns()] for _ in range(150)]
    pairs = [
        (prefix + make_random_turns(), prefix + make_random_turns())
        for prefix in prefixes
    ]
    input_dfs = map(to_dataframe, zip(*pairs))

    result = format_preferences(*input_dfs, SIMPLE_TEMPLATE, turns_per_part)

    for row, pair in zip(sorted(result.collect()), pairs, strict=True):
        prefix_len = len(commonprefix(pair))
        assert row.n_prompt_turns == prefix_len and row.prompt == render(
            pair[0][:prefix_len]
        )
        for column, conversation in zip(("chosen", "rejected"), pair):
            masked_texts = [
                row[column][start:end] for start, end in row[f"{column}_mask"]
            ]
            assert row[column] == render(conversation[prefix_len:])
            assert masked_texts == [
                f"{text}." for role, text in conversation[prefix_len:] if role == "bot"
            ]


def test_pair_with_hundreds_of_turns_produces_one_row(spark):
    def make_turns_df(*suffixes):
        conversations = enumerate([("me", "a")] * 300 + suffix for suffix in suffixes)
        return turns(
            spark,
            [
                (conv_id, i, *turn)
                for conv_id, conv in conversations
                for i, turn in enumerate(conv)
            ],
        )

    chosen_df = make_turns_df(
        [("bot", "b")] * 300, [("me", "b")] * 300 + [("bot", "b")], [("bot", "b")]
    )
    rejected_df = make_turns_df([("bot", "c")], [("bot", "c")], [("me", "c")])

    result = format_preferences(chosen_df, rejected_df, SIMPLE_TEMPLATE)

    prompt = "[me]a." * 300
    assert collect_tuples(
        result, "conv_id", "prompt", "chosen", "rejected", "is_trainable"
    ) == [
        (0, prompt, "[bot]b." * 300, "[bot]c.", True),
        (1, prompt, "[me]b." * 300 + "[bot]b.", "[bot]c.", True),
        (2, prompt, "[bot]b.", "[me]c.", False),
    ]
    with pytest.raises(InputError, match="3907 bytes of pair 0"):
        format_preferences(
            chosen_df, rejected_df, SIMPLE_TEMPLATE, max_pair_bytes=3_900
        )


def test_handles_edge_case_turns(spark):
    long_text = "x" * 1_000_000
    chosen = [
        (1, 0, "me", "a"),
        (1, 0, "me", "a"),
        (1, None, "bot", None),
        (1, 1, None, "b"),
    ]
    chosen += [
        (2, 0, "me", "z"),
        (2, 0, "me", "y"),
        (3, 0, "bot", long_text),
        (None, 0, "bot", "n"),
    ]
    rejected = [
        (1, 0, "me", "a"),
        (2, 5, "me", "y"),
        (2, 6, "me", "z"),
        (None, 0, "bot", "m"),
    ]

    result = format_preferences(
        turns(spark, chosen), turns(spark, rejected), SIMPLE_TEMPLATE
    )

    assert collect_tuples(result) == sort_rows(
        [
            (1, 1, "[me]a.", "[]b.[bot].", "", [(9, 10)], [], False),
            (2, 2, "[me]y.[me]z.", "", "", [], [], False),
            (3, 0, "", f"[bot]{long_text}.", "", [(5, 1_000_006)], [], False),
            (None, 0, "", "[bot]n.", "[bot]m.", [(5, 7)], [(5, 7)], True),
        ]
    )
    assert format_preferences(turns(spark, []), turns(spark, [])).isEmpty()


def test_turn_numbers_are_used_only_for_ordering(spark):
    chosen = [(1, 0, "me", "a"), (1, 1, "bot", "b")]
    rejected = [(1, 1_000, "me", "a"), (1, 2_000, "bot", "c")]

    result = format_preferences(
        turns(spark, chosen), turns(spark, rejected), SIMPLE_TEMPLATE
    )

    assert collect_tuples(result) == [
        (1, 1, "[me]a.", "[bot]b.", "[bot]c.", [(5, 7)], [(5, 7)], True)
    ]


def test_many_turns_with_null_id_and_turn_number_form_one_pair(spark):
    chosen = [(None, None, "bot", f"{i:04}") for i in range(1_000)]
    rejected = chosen[:250] + chosen[251:]

    result = format_preferences(
        turns(spark, chosen * 2), turns(spark, rejected), SIMPLE_TEMPLATE, 100
    )

    (row,) = result.collect()
    assert row.n_prompt_turns == 250 and len(row.chosen_mask) == 750
    masked_texts = [row.rejected[start:end] for start, end in row.rejected_mask]
    assert masked_texts == [f"{i:04}." for i in range(251, 1_000)]
