"""Repair conversation structure: blank, duplicate and truncated turns, and roles that do not alternate.

Spark orders the turns, flags their defects and applies the edits. The search in ``edit_search`` receives a one-letter
code per turn instead of the text, and runs once for each distinct code sequence in a batch.

Conversations are split into segments with a bounded number of turns, so most fit in one segment and are shuffled once.
For longer ones, each segment is searched between all pairs of grammar states, a second search over those transitions
selects the segment boundary states, and the segments are then repaired in parallel. The result is the same.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.labels import first_matching_label
from stintwise.llm.edit_search import (
    FINISHED,
    FORCED_DELETE,
    START,
    EditCosts,
    Transition,
    ShortestPathSearch,
    audit_of,
    compute_path_cost,
    iter_output_turns,
)
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordering import ordinal_rank
from stintwise.sources.scratch import frees_scratch, materialize

DEFECT_TYPES = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_TERMINAL_PUNCTUATION = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SEGMENT_KEY = ("conv_id", "segment")
_STEP_SCHEMA = "array<struct<audit: string, source: int, target: int, cost: long>>"
_PLAN_SCHEMA = (
    "cost long, audit string, outcome array<struct<place: int, role: string>>"
)


def _flag_defects(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's 1-based ``position`` and first ``fault``. Both rankings split up long conversations."""
    ordered_df = ordinal_rank(
        turns, ["conv_id"], ["turn", "role", "text"], "position", max_turns
    )
    hashed_df = ordered_df.withColumn("digest", F.sha2("text", 256))
    ranked_df = ordinal_rank(
        hashed_df, ["conv_id", "role", "digest"], ["position"], "copy", max_turns
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    conditions = [
        last_char == "",
        F.col("copy") > 1,
        ~last_char.isin(*_TERMINAL_PUNCTUATION),
    ]
    return ranked_df.withColumn(
        "fault", first_matching_label(dict(zip(DEFECT_TYPES, conditions)))
    )


def _build_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Return one row per conversation ``segment``, with its ordered ``turns`` and their search codes in ``letters``."""
    initial = F.substring("role", 1, 1)
    defect = F.col("fault")
    role_code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    turn_code = F.when(F.isnull(defect), role_code).when(
        defect == "truncated", F.translate(role_code, "suax", "SUAX")
    )
    turn = F.struct(
        "position",
        "turn",
        "role",
        "text",
        "fault",
        turn_code.otherwise(FORCED_DELETE).alias("letter"),
    )
    segment = F.expr(f"(position - 1) DIV {segment_turns:d}").alias("segment")
    segments = turns.groupBy("conv_id", segment).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return segments.withColumn("letters", F.array_join("turns.letter", ""))


def _find_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """For multi-segment conversations, return each segment's ``first`` and ``last`` state on the minimum-cost path."""

    @F.arrow_udf(_STEP_SCHEMA)
    def compute_transitions(turn_codes: pa.Array) -> pa.Array:
        steps = (
            ShortestPathSearch(costs.steps(codes)).as_one_step()
            for codes in turn_codes.to_pylist()
        )
        return pa.array(
            [[transition._asdict() for transition in step] for step in steps]
        )

    def iter_boundary_states(steps: list[list[dict]]) -> Iterator[dict]:
        transitions = [[Transition(**fields) for fields in step] for step in steps]
        *leading, final, _ = ShortestPathSearch(
            [*transitions, costs.closing_step()]
        ).cheapest(START, FINISHED)
        yield from (
            {"first": transition.source, "last": transition.target}
            for transition in leading
        )
        yield {"first": final.source, "last": FINISHED}

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def select_states(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_boundary_states(steps)) for steps in conversations.to_pylist()]
        )

    multi_segment_ids = segments.filter(F.col("segment") == 1).select("conv_id")
    codes_df = join_null_safe(
        segments.select(*_SEGMENT_KEY, "letters"),
        multi_segment_ids,
        ["conv_id"],
        "left_semi",
    ).repartition(*_SEGMENT_KEY)
    transitions_df = codes_df.select(
        "conv_id",
        F.struct("segment", compute_transitions("letters").alias("step")).alias(
            "passage"
        ),
    )
    steps_df = transitions_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("passage"))["step"].alias("steps")
    )
    states_df = steps_df.select(
        "conv_id", F.posexplode_outer(select_states("steps")).alias("segment", "states")
    )
    return states_df.select(*_SEGMENT_KEY, "states.*")


def _plan_edits(
    costs: EditCosts, start_state_col: Column, end_state_col: Column
) -> Column:
    """Return the ``cost``, ``audit`` and ``outcome`` of a segment's minimum-cost edits between two states."""

    def plan_segment(turn_codes: str, start_state: int, end_state: int) -> dict:
        closing_steps = [costs.closing_step()] if end_state == FINISHED else []
        path = ShortestPathSearch(costs.steps(turn_codes) + closing_steps).cheapest(
            start_state, end_state
        )
        return {
            "cost": compute_path_cost(path),
            "audit": audit_of(path),
            "outcome": list(iter_output_turns(path)),
        }

    @F.arrow_udf(_PLAN_SCHEMA)
    def plan_batch(
        turn_codes: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        outcome_type = pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))
        plans = map(
            cache(plan_segment),
            turn_codes.to_pylist(),
            start_states.to_pylist(),
            end_states.to_pylist(),
        )
        return pa.array(
            plans,
            pa.struct(
                {"cost": pa.int64(), "audit": pa.string(), "outcome": outcome_type}
            ),
        )

    return plan_batch("letters", start_state_col, end_state_col)


def _apply_edit(change: Column) -> Column:
    original = F.get("turns", change["place"])
    role = F.coalesce(change["role"], original["role"])
    text = F.coalesce(original["text"], F.lit(""))
    return F.struct(
        original["turn"].alias("source_turn"), role.alias("role"), text.alias("text")
    )


@dataclass(frozen=True)
class RepairResult:
    """The output of ``repair_conversations``.

    ``segments`` has one row per ``conv_id`` and ``segment``, with the distinct turn ``numbers``, role ``initials`` and
    ``faults``, the ``cost`` and ``audit`` of its edits, and the ``repaired`` turns. ``is_whole`` marks single-segment
    conversations. Materialize ``segments`` first if you need both ``turns()`` and ``report()``.
    """

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return ``conv_id``, consecutive 0-based ``turn``, ``source_turn`` (null if inserted), ``role`` and ``text``."""
        sizes_df = self.segments.select(*_SEGMENT_KEY, F.size("repaired").alias("size"))
        offset = F.sum("size").over(
            Window.partitionBy("conv_id").orderBy("segment")
        ) - F.col("size")
        offsets_df = materialize(
            sizes_df.select(*_SEGMENT_KEY, offset.alias("before")).filter("before > 0")
        )
        exploded_df = join_null_safe(self.segments, offsets_df, _SEGMENT_KEY).select(
            "conv_id", "before", F.posexplode("repaired")
        )
        return exploded_df.select(
            "conv_id", (F.zeroifnull("before") + F.col("pos")).alias("turn"), "col.*"
        )

    def report(self) -> DataFrame:
        """Return the defect counts before repair, and the ``cost`` and ``audit`` of the edits, per ``conv_id``.

        ``gaps`` counts missing turn numbers between the minimum and maximum. ``blank``, ``duplicate`` and ``truncated``
        count the turns with that defect. ``illegal`` counts invalid role transitions between adjacent turns.
        """

        def lag_last_element(col_name: str) -> Column:
            return F.lag(F.try_element_at(col_name, F.lit(-1))).over(
                Window.partitionBy("conv_id").orderBy("segment")
            )

        def is_invalid_transition(initial: Column, index: Column) -> Column:
            prev_initial = F.when(index == 0, F.col("initial_before")).otherwise(
                F.get("initials", index - 1)
            )
            return ~F.concat(prev_initial, initial).isin(*_VALID_ROLE_TRANSITIONS)

        def sum_sizes(array_col: Column) -> Column:
            return F.sum(F.size(array_col))

        def count_defects(defect_type: str) -> Column:
            return sum_sizes(F.filter("faults", lambda x: x == defect_type)).alias(
                defect_type
            )

        span = (
            F.max(F.array_max("numbers")).cast("decimal(20, 0)")
            - F.min(F.array_min("numbers"))
            + 1
        )
        gaps = F.zeroifnull(
            span - sum_sizes(F.array_except("numbers", F.array("number_before")))
        )
        boundary_cols = {
            "number_before": lag_last_element("numbers"),
            "initial_before": lag_last_element("initials"),
        }
        return (
            self.segments.withColumns(boundary_cols)
            .groupBy("conv_id")
            .agg(
                gaps.try_cast("long").alias("gaps"),
                *map(count_defects, DEFECT_TYPES),
                sum_sizes(F.filter("initials", is_invalid_transition)).alias("illegal"),
                F.sum("cost").alias("cost"),
                F.array_join(
                    F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"],
                    "",
                ).alias("audit"),
            )
        )


@frees_scratch
def _repair_segments(
    turns: DataFrame, costs: EditCosts, segment_turns: int
) -> DataFrame:
    (max_turns,) = (
        turns.groupBy("conv_id").count().agg(F.zeroifnull(F.max("count"))).first()
    )
    segments = _build_segments(_flag_defects(turns, max_turns), segment_turns)
    if max_turns > segment_turns:
        segments = materialize(segments)
        segments = join_null_safe(
            segments, materialize(_find_boundary_states(segments, costs)), _SEGMENT_KEY
        )
    else:
        segments = segments.selectExpr("*", "int(NULL) AS first", "int(NULL) AS last")
    plan = _plan_edits(
        costs, F.coalesce("first", F.lit(START)), F.coalesce("last", F.lit(FINISHED))
    )
    return segments.withColumn("plan", plan).select(
        *_SEGMENT_KEY,
        F.isnull("first").alias("is_whole"),
        F.array_distinct(F.array_compact("turns.turn")).alias("numbers"),
        F.transform("turns.role", lambda role: F.substring(role, 1, 1)).alias(
            "initials"
        ),
        F.col("turns.fault").alias("faults"),
        "plan.cost",
        "plan.audit",
        F.transform("plan.outcome", _apply_edit).alias("repaired"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 1024
) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text`` columns. A turn's defect is the first that applies:
    blank (only ASCII whitespace), duplicate (same role and text as an earlier turn in the conversation) or truncated
    (no final . ! or ?). The edits are Keep, Rerole (to user or assistant), Delete (required for blank and duplicate
    turns) and Insert (an empty turn). The audit string lists their initials; cost ties are broken by its ASCII order.

    Turns are ordered by number, nulls first, then by role and text. A null role or text is treated as empty, and rows
    with a null id form one conversation. Repeated rows count as duplicates. Texts are never shortened, other columns
    are ignored, and empty input gives empty results. ``segment_turns`` bounds task memory and does not affect results.
    """
    filled_cols = [
        F.coalesce(col_name, F.lit("")).alias(col_name) for col_name in ("role", "text")
    ]
    return RepairResult(
        _repair_segments(
            turns.select("conv_id", "turn", *filled_cols), costs, segment_turns
        )
    )
