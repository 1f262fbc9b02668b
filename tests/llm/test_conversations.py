"""Tests for conversation repair. All conversations are synthetic."""

import heapq
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stintwise.llm.conversations import DEFECT_TYPES, repair_conversations
from stintwise.llm.edit_search import (
    FINISHED,
    START,
    EditCosts,
    ShortestPathSearch,
    audit_of,
    compute_path_cost,
)
from stintwise.operators.sizing import GROUP_LIMIT_SETTING
from tests.helpers import get_physical_plan, collect_row_counts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONFLICTING_COLUMN_NAMES = (
    "position",
    "fault",
    "segment",
    "turns",
    "letters",
    "count",
    "copy",
    "first",
    "plan",
    "cost",
)


@pytest.fixture(scope="module")
def turns(table):
    return lambda rows: table(TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def enumerate_repair_audits(turn_codes, costs):
    """Yield the cost and audit string of every valid edit sequence, with up to two insertions per position."""
    insertions = [
        ("I" * len(roles), roles, costs.insert * len(roles))
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for code in turn_codes:
        penalty = costs.truncated * code.isupper()
        keep_edits = [
            ("K", code.lower(), penalty),
            ("R", "u", penalty + costs.rerole),
            ("R", "a", penalty + costs.rerole),
        ]
        choices += [
            [("D", "", costs.delete), *([] if code == "-" else keep_edits)],
            insertions,
        ]
    for edits in itertools.product(*choices):
        audits, roles, edit_costs = zip(*edits)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(edit_costs), "".join(audits)


def detect_faults(rows):
    for position, (role, text) in enumerate(rows):
        stripped = text.strip(" \t\n\x0b\x0c\r")
        defect_flags = [
            not stripped,
            (role, text) in rows[:position],
            not stripped.endswith((".", "!", "?")),
        ]
        yield next(itertools.compress(DEFECT_TYPES, defect_flags), None)


def find_min_cost_repair(rows, defects):
    """Find the minimum-cost repair with uniform-cost search, breaking ties by audit string."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, list(repaired)
        edits = [("I", 5, 0, ((role, ""),)) for role in ("user", "assistant")]
        if position < len(rows):
            edits.append(("D", 2, 1, ()))
        if position < len(rows) and defects[position] in (None, "truncated"):
            penalty = 5 if defects[position] else 0
            edits.append(("K", penalty, 1, (rows[position],)))
            edits += [
                ("R", penalty + 1, 1, ((role, rows[position][1]),))
                for role in ("user", "assistant")
            ]
        for edit, edit_cost, n_consumed, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + n_consumed,
                    repaired + new_turns,
                ),
            )


def reference_repair(all_rows):
    """Return the expected report row and repaired turns for each conversation."""
    results = {}
    for conv_id in {row[0] for row in all_rows}:
        conv_rows = [row[1:] for row in all_rows if row[0] == conv_id]
        conv_rows = [
            (turn is not None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        ]
        rows, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            turn for has_turn, turn, *_ in conv_rows if has_turn
        }
        defects = list(detect_faults(rows))
        n_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in itertools.pairwise(rows)
        )
        cost, audit, repaired = find_min_cost_repair(rows, defects)
        results[conv_id] = (
            n_missing_turns,
            *map(defects.count, DEFECT_TYPES),
            n_invalid_transitions,
            cost,
            audit,
        ), repaired
    return results


def generate_turn_rows(seed, lengths):
    rng = random.Random(seed)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "agent",
        "Tool",
        "",
        None,
    ]
    texts = [
        None,
        " \t",
        "Yes.",
        "Why? \n",
        "cut of",
        "é ",
        "long " * 3000 + "!",
        *[f"Fact {n}." for n in range(20)],
    ]
    return [
        (
            conv_id or None,
            rng.choice([None, *range(-1, length + 3)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, length in enumerate(lengths)
        for _ in range(length)
    ]


def assert_repair_matches_reference(repair, rows):
    expected = reference_repair(rows)
    assert collect_row_counts(repair.report()) == Counter(
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    )
    assert collect_row_counts(repair.turns().drop("source_turn")) == Counter(
        (conv_id, index, *turn)
        for conv_id, (_, repaired) in expected.items()
        for index, turn in enumerate(repaired)
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=4, insert=1, truncated=0)]
)
def test_search_matches_brute_force_minimum(costs):
    patterns = [
        "".join(turn_codes)
        for size in range(3)
        for turn_codes in itertools.product("suaxUA-", repeat=size)
    ]
    for turn_codes in [*patterns, "sua", "uua", "aau", "s-a", "xSa", "uAu", "ssu"]:
        path = ShortestPathSearch(
            [*costs.steps(turn_codes), costs.closing_step()]
        ).cheapest(START, FINISHED)
        assert (compute_path_cost(path), audit_of(path)) == min(
            enumerate_repair_audits(turn_codes, costs)
        ), turn_codes


def test_bound_and_dominance_pruning_keep_search_linear(monkeypatch):
    costs = EditCosts()
    call_counter = itertools.count()
    original_branches = ShortestPathSearch._branches
    monkeypatch.setattr(
        ShortestPathSearch,
        "_branches",
        lambda *args: (next(call_counter), original_branches(*args))[1],
    )
    turn_codes = "".join(random.Random(1).choices("uauaxsUA-", k=20_000))
    ShortestPathSearch([*costs.steps(turn_codes), costs.closing_step()]).cheapest(
        START, FINISHED
    )
    assert next(call_counter) < 12 * len(turn_codes)


def test_repair_matches_hand_computed_example(turns):
    texts = ["Be brief.", "Hi?", "Hi?", "Hello.", " ", "And then", "Bye!"]
    rows = [
        (7, *row)
        for row in zip(
            [0, 1, 1, 2, 4, 5, 7], ["system", *["user"] * 5, "assistant"], texts
        )
    ]
    repair = repair_conversations(turns(rows))
    assert repair.report().collect() == [(7, 2, 1, 1, 1, 4, 8, "KDDKDDK")]
    assert sorted(repair.turns().drop("conv_id").collect()) == [
        (0, 0, "system", "Be brief."),
        (1, 2, "user", "Hello."),
        (2, 7, "assistant", "Bye!"),
    ]


def test_low_insert_cost_adds_empty_turns(turns):
    repair = repair_conversations(
        turns([(1, 0, "assistant", "Hi."), (1, 1, "user", "Hm.")]), EditCosts(9, 9, 1)
    )
    assert sorted(repair.turns().drop("conv_id").collect()) == [
        (0, None, "user", ""),
        (1, 0, "assistant", "Hi."),
        (2, 1, "user", "Hm."),
        (3, None, "assistant", ""),
    ]


def test_repair_matches_reference_on_edge_cases_with_one_shuffle(turns):
    rows = generate_turn_rows(1, [i % 12 + 1 for i in range(400)])
    repair = repair_conversations(turns(rows + rows[::50]))
    assert_repair_matches_reference(repair, rows + rows[::50])
    assert get_physical_plan(repair.segments).count("Exchange") == 1


@pytest.mark.parametrize(("segment_turns", "group_limit"), [(1, 1000), (5, 2)])
def test_results_are_independent_of_segment_size_and_group_limit(
    turns, configure, segment_turns, group_limit
):
    configure(GROUP_LIMIT_SETTING, group_limit)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = generate_turn_rows(2, [150, 5, 10, *range(1, 25)])
    assert_repair_matches_reference(
        repair_conversations(turns(rows), segment_turns=segment_turns), rows
    )


def test_skewed_conversation_is_split_across_partitions(spark, configure):
    configure(GROUP_LIMIT_SETTING, 1000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id < 10000, -1, id DIV 4) AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    repair = repair_conversations(skewed_df, segment_turns=100)
    partition_sizes = (
        repair.segments.groupBy(F.spark_partition_id())
        .agg(F.sum(F.size("repaired")))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 30_000 / 5
    assert repair.report().filter("conv_id = -1").collect() == [
        (-1, 0, 0, 0, 0, 0, 0, "K" * 10_000)
    ]


def test_empty_input_returns_empty_results(turns):
    repair = repair_conversations(turns([]))
    assert repair.report().collect() == repair.turns().collect() == []
