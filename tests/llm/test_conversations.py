"""Table-based repair matches a brute-force search. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from coldledger.llm.arrays import lengths_to_offsets
from coldledger.llm.conversations import ConversationRepair, compute_transcript_digests
from coldledger.llm.edit_tables import (
    FORCED_DELETE,
    EDITS,
    ROLE_INITIALS,
    STATES,
    EditTables,
)

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("user", "assistant") * 3 + ("system", "tool", "User", "agent", "", None)
TEXTS = (
    None,
    "",
    " \t\r\n",
    "Hello.",
    "Hello.",
    "Why? \n",
    "cut of",
    "é!",
    "\xa0",
    "done.\x85",
)


def random_turns(
    rng: random.Random, num_conversations: int, max_turns: int = 9
) -> list[tuple]:
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, turn + 3, 0]),
            rng.choice(ROLES),
            (
                rng.choice(TEXTS)
                if rng.random() < 0.4
                else f"{turn} said{rng.choice('.. ')}"
            ),
        )
        for conv_id in range(num_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]


def brute_force_edit_script(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Return the minimum (cost, edit script) for a list of (role initial, defect) pairs.

    Enumerates every script with up to two insertions at each position.
    """
    insertions = [
        (0, "", ""),
        (2, "I", "u"),
        (2, "I", "a"),
        (4, "II", "ua"),
        (4, "II", "au"),
    ]
    edit_options = [insertions]
    for initial, defect in turns:
        penalty = int(defect == "truncated")
        retain_options = [
            (penalty, "K", initial),
            (2 + penalty, "R", "u"),
            (2 + penalty, "R", "a"),
        ]
        edit_options += [
            [(3, "D", "")] + retain_options * (defect in (None, "truncated")),
            insertions,
        ]
    scripts = (zip(*script) for script in product(*edit_options))
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, initials in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(initials))
    )


def dp_edit_script(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Return the minimum (cost, edit script) by backward dynamic programming over full scripts."""
    next_role = {"^": "u", "s": "u", "u": "a", "a": "u"}
    suffix = {"^": (0, ""), "s": (4, "II"), "u": (2, "I"), "a": (0, "")}
    for initial, defect in reversed(turns):
        best, penalty = {}, int(defect == "truncated")
        for state in next_role:
            transitions = [(3, "D", state)]
            if defect in (None, "truncated"):
                transitions += [(2 + penalty, "R", next_role[state])]
                transitions += [(penalty, "K", initial)] * (
                    initial == next_role[state] or state + initial == "^s"
                )
            best[state] = min(
                (cost + suffix[target][0], edit + suffix[target][1])
                for cost, edit, target in transitions
            )
        for state in list(next_role) * 2:
            best[state] = min(
                best[state],
                (2 + best[next_role[state]][0], "I" + best[next_role[state]][1]),
            )
        suffix = best
    return suffix["^"]


def reference_repair(turns: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """Return the report and repaired turns for one conversation's (turn, role, text) rows."""
    turns = sorted(turns, key=lambda row: [(value is not None, value) for value in row])
    defects, seen = [], set()
    for _, role, text in turns:
        stripped = (text or "").strip(" \t\n\x0b\x0c\r")
        if not stripped or (role, text) in seen:
            defects.append("duplicate" if stripped else "blank")
        else:
            defects.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [(role or "?")[0] for _, role, _ in turns]
    cost, script = dp_edit_script(list(zip(initials, defects)))

    repaired, remaining = [], iter(turns)
    for edit in script:
        _, role, text = (None, None, "") if edit == "I" else next(remaining)
        expected_role = (
            "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
        )
        if edit != "D":
            repaired.append((role if edit == "K" else expected_role, text))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(initials)
    )
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (gaps, *defect_counts, invalid_transitions, cost, script), repaired


def transcript_digest(repaired: list[tuple[str, str]]) -> str:
    return hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()


def decode_symbols(symbols: tuple[int, ...]) -> list[tuple[str, str | None]]:
    return [
        (
            ("u", "blank")
            if symbol == FORCED_DELETE
            else (ROLE_INITIALS[symbol // 2], (None, "truncated")[symbol % 2])
        )
        for symbol in symbols
    ]


def test_reference_dp_matches_brute_force():
    sequences = [
        seq
        for length in range(3)
        for seq in product(range(FORCED_DELETE + 1), repeat=length)
    ]
    sequences += random.Random(0).sample(
        list(product(range(FORCED_DELETE + 1), repeat=3)), 20
    )
    assert all(
        dp_edit_script(decode_symbols(seq))
        == brute_force_edit_script(decode_symbols(seq))
        for seq in sequences
    )


def test_edit_tables_match_reference_dp_on_short_and_long_sequences():
    rng = random.Random(1)
    sequences = [
        seq
        for length in range(1, 5)
        for seq in product(range(FORCED_DELETE + 1), repeat=length)
    ]
    sequences += [
        rng.choices(range(FORCED_DELETE + 1), k=rng.randint(5, 60)) for _ in range(1500)
    ]
    offsets = lengths_to_offsets(np.array(list(map(len, sequences))))
    zeros = np.zeros(len(sequences), int)
    edits, states, costs = EditTables().trace(
        np.concatenate(sequences), offsets, zeros, zeros
    )
    for seq, start, end, cost in zip(sequences, offsets, offsets[1:], costs):
        trailing_insert = "I" * (STATES[states[end - 1]] == "u")
        script = "".join(EDITS[edit] for edit in edits[start:end]) + trailing_insert
        assert (cost + 2 * len(trailing_insert), script) == dp_edit_script(
            decode_symbols(seq)
        )


@pytest.mark.parametrize("turns_per_segment", [2**14, 7])
def test_repair_matches_reference_for_any_segment_size(spark, turns_per_segment):
    rng = random.Random(2)
    rows = random_turns(rng, 300)
    rows += [(-1, 20 * conv_id + (turn or 0), *rest) for conv_id, turn, *rest in rows]
    rows += [(None, None, role, text) for _, _, role, text in rows[:60]]
    rows += [(-2, 1, "user", "Again?")] * 50 + [
        (-3, 2**62, "assistant", "long " * 200_000)
    ]
    rng.shuffle(rows)
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 place", "2 digest", "3 key"
    )
    repair = ConversationRepair(messages_df, turns_per_segment=turns_per_segment)

    input_turns = defaultdict(list)
    repaired = defaultdict(list)
    scripts = defaultdict(str)
    for conv_id, *turn in rows:
        input_turns[conv_id].append(turn)
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in input_turns.items()
    }
    for row in repair.repaired().orderBy("position").collect():
        repaired[row.conv_id].append((row.role, row.text))
    assert {
        row[0]: (row[1:], repaired[row[0]]) for row in repair.report().collect()
    } == expected
    for row in repair.edits().orderBy("place").collect():
        scripts[row.conv_id] += row.edit
    assert scripts == {conv_id: report[-1] for conv_id, (report, _) in expected.items()}
    assert dict(compute_transcript_digests(repair.repaired()).collect()) == {
        conv_id: transcript_digest(turns)
        for conv_id, turns in repaired.items()
        if turns
    }


def test_empty_input_returns_empty_results(spark):
    repair = ConversationRepair(spark.createDataFrame([], MESSAGES_SCHEMA))
    assert (
        repair.report().collect()
        == compute_transcript_digests(repair.repaired()).collect()
        == []
    )
