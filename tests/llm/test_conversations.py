"""Tests for conversation repair. All chat messages are synthetic."""

from __future__ import annotations

import random
from dataclasses import asdict
from itertools import product

import pytest
from hypothesis import given, settings, strategies

from kinwalk.llm import conversations, role_edits
from kinwalk.llm.conversations import ConversationRepair
from kinwalk.llm.role_edits import EditCosts, RoleEditor
from tests.compare import assert_rows_equal
from tests.llm import plain_versions as plain

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SYMBOLS = "suaxSUAX-"
EDGE_CASE_MESSAGES = [
    (None, 1, "user", "No id?"),
    (None, 4, "assistant", "None."),
    (-1, None, None, None),
    (-2, None, "assistant", "No turns."),
    (-2, None, "", "No role"),
    (-3, 0, "user", "Long " * 100_000),
    (-3, 0, "user", "Long " * 100_000),
    (-3, 0, "user", "Long " * 100_000 + "enough?\n"),
]

runs = strategies.lists(
    strategies.tuples(strategies.sampled_from(SYMBOLS), strategies.integers(1, 11)),
    max_size=6,
)
cost_values = strategies.integers(0, 5)
costs_strategy = strategies.builds(
    EditCosts, cost_values, cost_values, strategies.integers(1, 5), cost_values
)


def reference_edits(symbols: str, costs: EditCosts) -> tuple[str, int]:
    faults = {"-": "blank", **dict.fromkeys("SUAX", "truncated")}
    cost, audit, _ = plain.find_min_cost_edits(
        [(s.lower(), "", faults.get(s)) for s in symbols], **asdict(costs)
    )
    return audit, cost


def make_conversations(seed: int, lengths: list[int]) -> list[tuple]:
    """Generate conversations with skipped, duplicate and null turn numbers, unknown roles, and every fault type."""
    rng, rows = random.Random(seed), []
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "admin", "User", None]
    for conv_id, length in enumerate(lengths):
        for _ in range(length):
            body = f"Text {rng.randrange(length)}"
            text = rng.choice(
                [
                    f"{body}.",
                    f"{body}.",
                    f"{body}!",
                    f"{body}? \n",
                    body,
                    f"{body}.\xa0",
                    " \t",
                    None,
                ]
            )
            turn = None if rng.random() < 0.05 else rng.randrange(-2, length + 2)
            rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2, 7]
            )
    return rows


def assert_repaired(
    spark, rows: list[tuple], costs: EditCosts = EditCosts()
) -> ConversationRepair:
    df = spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "0 AS segment", "0 AS conversation", "0 AS cost"
    )
    repair = ConversationRepair(df, costs)
    expected = plain.repaired_conversations(rows, **asdict(costs)).items()
    assert_rows_equal(
        repair.report(), [(conv_id, *report) for conv_id, (report, _) in expected]
    )
    assert_rows_equal(
        repair.digests(),
        [
            (conv_id, plain.transcript_digest(repaired))
            for conv_id, (_, repaired) in expected
        ],
    )
    messages = [
        (conv_id, turn, *message)
        for conv_id, (_, repaired) in expected
        for turn, message in enumerate(repaired)
    ]
    assert_rows_equal(repair.messages().drop("edit", "source_turn"), messages)
    return repair


def test_edits_match_reference_for_all_short_conversations():
    editor = RoleEditor()
    for symbols in map(
        "".join,
        (
            sequence
            for length in range(5)
            for sequence in product(SYMBOLS, repeat=length)
        ),
    ):
        assert editor.edit(symbols)[:2] == reference_edits(symbols, EditCosts())


@settings(deadline=None)
@given(runs, costs_strategy)
def test_edits_for_symbol_runs_match_per_message_search(symbol_runs, costs):
    symbols = "".join(symbol * length for symbol, length in symbol_runs)
    assert RoleEditor(costs).edit(symbols)[:2] == reference_edits(symbols, costs)


def test_min_plus_product_count_is_logarithmic_in_run_length(monkeypatch):
    calls = []
    original_min_plus = role_edits._min_plus
    monkeypatch.setattr(
        role_edits,
        "_min_plus",
        lambda *args: calls.append(args) or original_min_plus(*args),
    )
    editor = RoleEditor()
    assert editor.edit("u" * 1_000_000)[:2] == ("KR" * 500_000, 1_000_000)
    assert len(calls) == 19 and editor._unroll.cache_info().misses < 100


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hi!"),
        (2, "assistant", "Hi!"),
        (5, "user", "Tell me"),
    ]
    repair = assert_repaired(spark, [(7, *row) for row in [*rows, (6, "tool", "42.")]])
    assert_rows_equal(repair.report(), [(7, 2, 0, 1, 1, 3, 8, "KIKDKR")])
    expected = [
        ("system", "K", 0),
        ("user", "I", None),
        ("assistant", "K", 1),
        ("user", "K", 5),
        ("assistant", "R", 6),
    ]
    assert_rows_equal(
        repair.messages().drop("conv_id", "text"),
        [(turn, *row) for turn, row in enumerate(expected)],
    )


def test_edge_case_conversations_match_reference(spark):
    assert_repaired(
        spark,
        [*make_conversations(1, [1, 2, 3, 5, 8] * 20 + [60]), *EDGE_CASE_MESSAGES],
    )


def test_segmented_conversations_match_reference(
    spark, everything_is_large, monkeypatch
):
    monkeypatch.setattr(conversations, "SEGMENT_WEIGHT", 300)
    blank_rows = [(-4, turn, "user", "") for turn in range(12)]
    null_id_rows = [(None, *row[1:]) for row in make_conversations(3, [20])]
    rows = [
        *make_conversations(2, [1, 2, 3, 9, 30, 150]),
        *EDGE_CASE_MESSAGES,
        *blank_rows,
        *null_id_rows,
    ]
    segments_df = assert_repaired(spark, rows, EditCosts(rerole=3, delete=2))._segments
    assert (
        segments_df.selectExpr("max(length(replace(audit, 'I')))").first()[0]
        <= 300 // 64 + 1
    )


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert_repaired(spark, [])
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
