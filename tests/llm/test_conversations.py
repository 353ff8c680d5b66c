"""Tests for conversation repair against an exhaustive search. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from epitally.llm.conversations import repair_conversations, summarise_repairs
from epitally.llm.edit_search import EditSearch, crossing_prices, find_boundary_states
from epitally.sources.tables import create_small_df
from tests.llm.corpora import sorted_tuples, with_conflicting_columns
from tests.support import assert_scalable_plan, get_physical_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("user", "assistant")
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def find_min_cost_edits(turns):
    """Run uniform-cost search over all edits and insertions for ``(role, text, fault)`` turns."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, messages = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in messages)
        if not VALID_ROLE_PREFIX.fullmatch(initials) or (position, initials) in visited:
            continue
        visited.add((position, initials))
        if position == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(initials):
            return cost, audit, messages
        options = [(2, "I", 0, [(role, "")]) for role in ROLES]
        if position < len(turns):
            role, text, fault = turns[position]
            options.append((3, "D", 1, []))
            if fault in (None, "truncated"):
                options.append((bool(fault), "K", 1, [(role, text)]))
                options += [
                    (2 + bool(fault), "R", 1, [(new_role, text)]) for new_role in ROLES
                ]
        for edit_cost, edit, step, added in options:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, position + step, (*messages, *added)),
            )


def reference_summary(conv_id, rows):
    """Compute the expected repair summary for one conversation's ``(turn, role, text)`` rows."""
    filled = [(turn, role or "", text or "") for turn, role, text in rows]
    turns, seen = [], set()
    for _, role, text in sorted(
        filled, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
    ):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults = {"blank": not last_char, "duplicate": (role, text) in seen}
        faults["truncated"] = last_char not in ".!?"
        turns.append(
            (role, text, next((name for name in faults if faults[name]), None))
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        [turn[2] for turn in turns].count(fault)
        for fault in ("blank", "duplicate", "truncated")
    ]
    transitions = [left[0][:1] + right[0][:1] for left, right in pairwise(turns)]
    n_illegal = sum(pair not in ("su", "ua", "au") for pair in transitions)
    cost, audit, messages = find_min_cost_edits(turns)
    digest = hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    return conv_id, n_gaps, *fault_counts, n_illegal, cost, audit, digest


def reference_summaries(rows):
    by_id = defaultdict(list)
    for conv_id, *row in rows:
        by_id[conv_id].append(row)
    return sorted_tuples(
        reference_summary(*conversation) for conversation in by_id.items()
    )


def random_turns(seed, conversations, longest):
    rng = random.Random(seed)
    roles = [*ROLES * 4, "system", "tool", "User", "", None]
    texts = [
        "Yes.",
        "Why? \n",
        "and then",
        "世界。",
        "🙂!",
        "",
        " \t\x0b",
        "\xa0",
        None,
    ]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn + 3, None]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Line {turn}."] * 12]),
        )
        for conv_id in [None, *range(conversations)]
        for turn in range(rng.randint(1, longest))
    ]


def test_edit_search_matches_reference_cost_and_tie_break_on_all_short_sequences():
    turn_by_code = {"-": ("user", "", "blank"), "U": ("user", "", "truncated")}
    turn_by_code |= {
        "S": ("system", "", "truncated"),
        **{code: (code, "", None) for code in "suao"},
    }
    for sequence in (
        "".join(codes)
        for size in range(5)
        for codes in product(turn_by_code, repeat=size)
    ):
        audit, cost, _ = EditSearch(f"{sequence}$").cheapest()
        assert (cost, audit) == find_min_cost_edits(
            [turn_by_code[code] for code in sequence]
        )[:2], sequence


def test_chunked_search_matches_single_search():
    rng = random.Random(3)
    for _ in range(400):
        sequence = "".join(rng.choices("uuuaaasoUAS--", k=rng.randint(1, 30)))
        chunk_size = rng.randint(1, 6)
        chunks = [
            sequence[i : i + chunk_size] for i in range(0, len(sequence), chunk_size)
        ]
        chunks[-1] += "$"
        states = find_boundary_states(
            np.array([crossing_prices(chunk) for chunk in chunks])
        )
        audits = [
            EditSearch(chunk, goal_state).cheapest(start_state).audit
            for chunk, (start_state, goal_state) in zip(
                chunks, pairwise(states), strict=True
            )
        ]
        assert "".join(audits) == EditSearch(f"{sequence}$").cheapest().audit


@pytest.mark.parametrize("alphabet", ["u", "s", "ua", "uaosUA-"])
def test_memoizing_failed_states_bounds_search_expansions(alphabet):
    search = EditSearch("".join(random.Random(1).choices(alphabet, k=1000)) + "$")
    assert search.cheapest() and search.expansions < 250 * 1000


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hi!"),
        (5, "user", "How can I"),
        (6, "assistant", "Like so."),
        (7, "user", "Bye."),
    ]
    schema = "id string, n int, by string, t string"
    df = create_small_df(spark, [("a", *turn) for turn in turns], schema)
    column_names = {"id_col": "id", "turn_col": "n", "role_col": "by", "text_col": "t"}
    (row,) = repair_conversations(df, **column_names).collect()
    assert row[:-1] == ("a", 0, True, 2, 0, 1, 1, 3, 8, "KKDRKKKI")
    assert list(map(tuple, row.messages)) == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi!"),
        ("user", "How can I"),
        ("assistant", "Like so."),
        ("user", "Bye."),
        ("assistant", ""),
    ]


@pytest.mark.parametrize("part_turns", [1024, 4])
def test_edge_case_turns_match_reference_with_and_without_chunking(spark, part_turns):
    rows = random_turns(5, conversations=150, longest=12)
    rows += [
        *rows[:40],
        (900, 0, "user", "long " * 400_000),
        *[(901, 1, "user", "Again.")] * 30,
    ]
    turns = with_conflicting_columns(create_small_df(spark, rows, SCHEMA)).repartition(
        3
    )
    summary = summarise_repairs(repair_conversations(turns, part_turns=part_turns))
    assert_scalable_plan(summary)
    assert sorted_tuples(summary.collect()) == reference_summaries(rows)


def test_skewed_conversation_is_split_into_bounded_chunks(spark):
    rng = random.Random(2)
    rows = [
        (-1, turn, rng.choice(ROLES), f"Line {turn % 2900}.") for turn in range(3000)
    ]
    turns = create_small_df(
        spark, rows + random_turns(6, conversations=1000, longest=11), SCHEMA
    )
    chunked = repair_conversations(turns, part_turns=100)
    assert chunked.selectExpr("max(length(replace(audit, 'I', '')))").first()[0] <= 100
    expected = summarise_repairs(repair_conversations(turns, part_turns=5000))
    assert sorted_tuples(summarise_repairs(chunked).collect()) == sorted_tuples(
        expected.collect()
    )


def test_small_conversations_are_shuffled_once(spark):
    turns = create_small_df(spark, random_turns(1, conversations=5, longest=5), SCHEMA)
    assert get_physical_plan(repair_conversations(turns)).count("- Exchange ") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        summarise_repairs(
            repair_conversations(create_small_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
