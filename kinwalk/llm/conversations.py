"""Repair chat logs so that user and assistant turns alternate, with no blank or duplicate messages.

Each conversation is packed into *segments* of bounded size; nearly all fit in one. Edit planning sends Python only
one symbol per message (see `role_edits`), and the text stays in Spark. The segments of a long conversation are
processed by separate tasks. Each is summarized as a small transition matrix, and only these summaries are grouped
by conversation to compute every segment's entry state and cost-to-go (`outlook`). The resulting edits are
identical to those of the unsplit conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, right, rtrim
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from kinwalk.llm import batches, role_edits
from kinwalk.llm.role_edits import START, STATES, UNUSABLE, EditCosts, RoleEditor
from kinwalk.operators import skew
from kinwalk.sources.scratch import StagedTable, scratch_scope, stage

# Target segment size, which its last message may exceed. A message's weight is its bytes plus a fixed overhead.
SEGMENT_WEIGHT = 2 << 20
_WEIGHT = "octet_length(text) + octet_length(role) + 64L"
FAULTS = ("blank", "duplicate", "truncated")

_SEGMENT = ["conversation", "segment"]
_PLAN = "struct<audit: string, cost: bigint, outcome: array<struct<number: int, role: string>>>"


class ConversationRepair:
    """Minimum-cost repair of each conversation in `messages(conv_id, turn, role, text)`, materialized eagerly.

    Messages are ordered by `turn` (nulls first), then role and text. Each is flagged with the first fault that
    applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an earlier message), or
    *truncated* (does not end in `.`, `!` or `?`). Blank and duplicate messages are deleted. The rest are kept,
    assigned a new role or deleted, and empty messages are inserted, so that the role initials match `(s?(ua)+)?`.

    A null role or text is treated as empty, rows with a null `conv_id` form one conversation, and repeated rows
    count as duplicates. Empty input gives empty results. Texts may be any length. Other columns are ignored.
    """

    def __init__(self, messages: DataFrame, costs: EditCosts = EditCosts()):
        normalized = messages.selectExpr(
            "struct(conv_id) AS conversation",
            "bigint(turn) AS turn",
            "coalesce(string(role), '') AS role",
            "coalesce(string(text), '') AS text",
        )
        with scratch_scope() as materialize:
            repaired = materialize(
                _repair_segments(_segments(normalized, costs), costs),
                n_cut="count_if(is_cut)",
            )
        self._segments = repaired.rows
        self._any_is_cut = repaired.measures["n_cut"] > 0

    def messages(self) -> DataFrame:
        """Return the repaired `(conv_id, turn, role, text, edit, source_turn)`, with turns renumbered from 0.

        `edit` is K (kept), R (role changed) or I (inserted). `source_turn` is the original turn of a K or R message.
        """
        exploded = self._segments.selectExpr(
            "conversation.conv_id", "first_turn", "posexplode(repaired) AS (pos, row)"
        )
        return exploded.selectExpr("conv_id", "first_turn + pos AS turn", "row.*")

    def report(self) -> DataFrame:
        """Return `(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)` for each conversation.

        `gaps` counts missing turns between the first and last (null on 64-bit overflow). `illegal` counts adjacent
        message pairs whose role initials are not su, ua or au. `audit` is the edit script; ties in cost go to the
        script that sorts first in ASCII order.
        """
        over_clause = "OVER (PARTITION BY conversation ORDER BY segment)"
        with_boundary_flags = self._segments.selectExpr(
            "* EXCEPT (repaired)",
            f"lag(last_initial) {over_clause} || first_initial NOT IN ('su', 'ua', 'au') AS starts_illegally",
            f"lag(max_turn) {over_clause} = min_turn AS continues_turn",
        )
        turn_span = "cast(max(max_turn) AS decimal(21)) - min(min_turn) + 1"
        totals = with_boundary_flags.groupBy("conversation").agg(
            expr(
                f"try_cast(coalesce({turn_span} - sum(n_turns) + count_if(continues_turn), 0) AS bigint) AS gaps"
            ),
            *(expr(f"sum({fault}) AS {fault}") for fault in FAULTS),
            expr("sum(illegal) + count_if(starts_illegally) AS illegal"),
            expr("sum(cost) AS cost"),
            expr(
                "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') AS audit"
            ),
        )
        return totals.selectExpr("conversation.conv_id", "* EXCEPT (conversation)")

    def digests(self) -> DataFrame:
        """Return `(conv_id, sha256)` for each repaired conversation, serialized as `role:text` lines.

        Partial SHA-256 hashes cannot be merged, so a long conversation streams through one task, segment by segment.
        """
        lines_expr = (
            r"array_join(transform(repaired, row -> row.role || ':' || row.text), '\n')"
        )
        hashes = self._segments.where("NOT is_cut").selectExpr(
            "conversation", f"sha2({lines_expr}, 256) AS sha256"
        )
        if self._any_is_cut:
            batches.limit_arrow_batch_size(hashes.sparkSession)
            segments = self._segments.where("is_cut").selectExpr(
                *_SEGMENT, f"binary({lines_expr}) AS lines"
            )
            segments = segments.repartition("conversation").sortWithinPartitions(
                *_SEGMENT
            )
            hashes = hashes.union(
                segments.mapInArrow(
                    partial(_hash_conversations, to_arrow_schema(hashes.schema)),
                    hashes.schema,
                )
            )
        return hashes.select("conversation.conv_id", "sha256")


def _segments(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Build packed segments, each with its entry `state`, cost-to-go (`outlook`) and repaired `first_turn`."""
    sizes = df.groupBy("conversation").agg(
        expr("count(1) AS n_members"), expr(f"sum({_WEIGHT}) AS weight")
    )
    oversized = StagedTable(sizes.where(f"weight > {SEGMENT_WEIGHT} AND n_members > 1"))
    if not oversized.count:
        return _build_single_segments(df)
    joined = skew.salted_join_totals(
        df, oversized.rows, "conversation", "turn, text", "left"
    )
    short_df, long_df = (
        joined.where(f"weight {predicate}").select(df.columns)
        for predicate in ("IS NULL", "IS NOT NULL")
    )
    return _build_single_segments(short_df).unionByName(
        _propagate_segment_states(stage(_packed(_assign_segments(long_df))), costs)
    )


def _build_single_segments(df: DataFrame) -> DataFrame:
    """Build one segment per conversation in a single shuffle."""
    seen_expr = "row_number() OVER (PARTITION BY conversation, role, text ORDER BY turn) > 1 AS seen"
    return _packed(
        df.repartition("conversation").selectExpr("*", seen_expr, "0L AS segment")
    ).selectExpr(
        "*",
        "false AS is_cut",
        f"{START} AS state",
        "cast(NULL AS array<double>) AS outlook",
        "0L AS first_turn",
    )


def _assign_segments(df: DataFrame) -> DataFrame:
    """Add `segment` and `seen` to long conversations, avoiding skew from one conversation or one repeated row."""
    # Range partitioning samples its bounds, so use an equivalent sort key that stays short for long texts.
    tiebreaker = "row_number() OVER (PARTITION BY conversation, turn, role, left(text, 64) ORDER BY text) AS tied"
    deduplicated = StagedTable(
        df.groupBy(df.columns).count().selectExpr("*", tiebreaker), most="max(count)"
    )
    expanded = skew.repeat_rows(
        deduplicated.rows, "count", "copy", deduplicated.measures["most"]
    ).selectExpr(
        *df.columns,
        "struct(turn, role, left(text, 64), tied, copy) AS place",
        f"{_WEIGHT} AS weight",
    )
    with_offsets = stage(
        skew.add_running_total(expanded, "conversation", "place", "weight").selectExpr(
            *df.columns,
            "conversation_start AS start",
            "struct(conversation, role, sha2(text, 256)) AS content",
        )
    )
    first_seen = with_offsets.groupBy("content").agg(
        expr("min(start) AS first_start"), expr("count(1) AS n_members")
    )
    return skew.salted_join_totals(
        with_offsets, first_seen.where("n_members > 1"), "content", "start", "left"
    ).selectExpr(
        *df.columns,
        "coalesce(start > first_start, false) AS seen",
        f"start DIV {SEGMENT_WEIGHT} AS segment",
    )


def _packed(df: DataFrame) -> DataFrame:
    """Aggregate each segment into sorted `messages`, with one character per message in `initials` and `symbols`."""
    fault_expr = """CASE WHEN ending = '' THEN 'blank' WHEN seen THEN 'duplicate'
        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    symbol_expr = f"if(m.fault IS NULL, m.initial, if(m.fault = 'truncated', upper(m.initial), '{UNUSABLE}'))"
    return (
        df.withColumn(
            "ending", right(rtrim("text", lit(batches.SPACES.decode())), lit(1))
        )
        .selectExpr(
            "*",
            f"{fault_expr} AS fault",
            "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x') AS initial",
        )
        .groupBy(*_SEGMENT)
        .agg(
            expr(
                "sort_array(collect_list(struct(turn, role, text, seen, fault, initial))) AS messages"
            )
        )
        .selectExpr(
            "*",
            "array_join(messages.initial, '') AS initials",
            f"array_join(transform(messages, m -> {symbol_expr}), '') AS symbols",
        )
    )


def _propagate_segment_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Propagate the cost-to-go backward through each conversation's segments, then the entry states forward."""
    key_ddl = segments.select(*_SEGMENT).schema.toDDL()
    symbols_df = skew.spread(segments.select(*_SEGMENT, "symbols"), *_SEGMENT)
    costs_to_go = (
        symbols_df.select(
            *_SEGMENT,
            _make_segment_udf(_compute_transition, costs, "array<double>")(
                "symbols"
            ).alias("transition"),
        )
        .groupBy("conversation")
        .applyInArrow(
            lambda parts: _backward_pass(parts, costs),
            f"{key_ddl}, outlook array<double>",
        )
    )
    exit_states = _make_segment_udf(
        _compute_exit_states, costs, "array<struct<state: int, n_messages: bigint>>"
    )("symbols", "outlook")
    entry_states = (
        symbols_df.join(costs_to_go, _SEGMENT)
        .select(*_SEGMENT, "outlook", exit_states.alias("exits"))
        .groupBy("conversation")
        .applyInArrow(
            _forward_pass,
            f"{key_ddl}, outlook array<double>, state int, first_turn bigint",
        )
    )
    return segments.join(StagedTable(entry_states).lookup(), _SEGMENT).selectExpr(
        "*", "true AS is_cut"
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Apply the edits to each segment's messages and compute its partial aggregates for the report."""
    source_expr = "get(messages, made.number)"
    message_expr = f"""struct(
        coalesce(made.role, {source_expr}.role) AS role,
        coalesce({source_expr}.text, '') AS text,
        CASE WHEN made.number IS NULL THEN 'I' WHEN made.role IS NULL THEN 'K' ELSE 'R' END AS edit,
        {source_expr}.turn AS source_turn)"""
    return segments.withColumn(
        "plan",
        _make_segment_udf(_plan_edits, costs, _PLAN)("symbols", "state", "outlook"),
    ).selectExpr(
        *_SEGMENT,
        "is_cut",
        "first_turn",
        f"transform(plan.outcome, made -> {message_expr}) AS repaired",
        "plan.audit",
        "plan.cost",
        *(
            f"size(filter(messages.fault, fault -> fault = '{fault}')) AS {fault}"
            for fault in FAULTS
        ),
        "regexp_count(initials, '(?!su|ua|au).(?=.)') AS illegal",
        "left(initials, 1) AS first_initial",
        "right(initials, 1) AS last_initial",
        "array_min(messages.turn) AS min_turn",
        "array_max(messages.turn) AS max_turn",
        "size(array_distinct(array_compact(messages.turn))) AS n_turns",
    )


def _make_segment_udf(
    func: Callable, costs: EditCosts, result_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func(editor, *values)` on each row."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = map(
            partial(func, RoleEditor(costs)),
            *(column.to_pylist() for column in columns),
        )
        return pa.array(results, arrow_type)

    return arrow_udf(apply, result_type)


def _compute_transition(editor: RoleEditor, symbols: str) -> np.ndarray:
    return editor.transition(symbols).ravel()


def _compute_exit_states(
    editor: RoleEditor, symbols: str, outlook: list | None
) -> list[tuple[int, int]]:
    """Return the segment's exit state and repaired message count for each possible entry state."""
    scripts = (
        editor.edit(symbols, state, outlook and tuple(outlook)) for state in STATES
    )
    return [
        (script.state, len(script.audit) - script.audit.count("D"))
        for script in scripts
    ]


def _plan_edits(
    editor: RoleEditor, symbols: str, state: int, outlook: list | None
) -> tuple:
    audit, cost, _ = editor.edit(symbols, state, outlook and tuple(outlook))
    return audit, cost, list(role_edits.apply_edits(audit, symbols, state))


def _backward_pass(parts: pa.Table, costs: EditCosts) -> pa.Table:
    """Compute the cost-to-go after each segment of one conversation (null for the last segment)."""
    parts = parts.sort_by("segment")
    cost_to_go = RoleEditor(costs).ending
    costs_to_go = [None]
    for transition in parts["transition"].to_numpy()[:0:-1]:
        cost_to_go = role_edits.propagate_cost_to_go(
            transition.reshape(len(STATES), -1), cost_to_go
        )
        costs_to_go.append(cost_to_go)
    return parts.select(_SEGMENT).append_column(
        "outlook", pa.array(costs_to_go[::-1], pa.list_(pa.float64()))
    )


def _forward_pass(parts: pa.Table) -> pa.Table:
    """Compute the entry state and first repaired turn number for each segment of one conversation."""
    parts = parts.sort_by("segment")
    states = [START]
    first_turns = [0]
    for exit_states in parts["exits"][:-1]:
        selected_exit = exit_states[states[-1]].as_py()
        states.append(selected_exit["state"])
        first_turns.append(first_turns[-1] + selected_exit["n_messages"])
    with_states = parts.drop_columns("exits").append_column(
        "state", pa.array(states, pa.int32())
    )
    return with_states.append_column("first_turn", pa.array(first_turns, pa.int64()))


def _hash_conversations(
    schema: pa.Schema, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in parts for row in batch.to_pylist())
    for conversation, segments in groupby(rows, itemgetter("conversation")):
        digest = hashlib.sha256()
        for i, lines in enumerate(filter(None, map(itemgetter("lines"), segments))):
            digest.update(b"\n" if i else b"")
            digest.update(lines)
        yield pa.record_batch([[conversation], [digest.hexdigest()]], schema=schema)
