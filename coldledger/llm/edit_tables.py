"""Block lookup tables for finding the minimum-cost edits that make turn roles alternate.

The remaining cost of a conversation depends on the entry state, so it is a vector of four costs.
After subtracting the minimum, only sixteen distinct cost vectors occur. This enables the Method of
Four Russians (Masek and Paterson, "A faster algorithm computing string edit distances", 1980): for
every cost vector and block of turns, a table stores the vector before the block and the cost
subtracted during normalisation. Blocks are looked up from last to first. For the traceback, each
block is then expanded backward into per-turn cost vectors. With the exact remaining cost known,
the first optimal edit in ASCII order can be chosen at every turn.
"""

from collections.abc import Iterator
from math import inf

import numpy as np

from coldledger.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1
# Per-turn edits in ASCII order: delete, keep or reassign the role, optionally after an insertion.
# Inserting before a deletion, or twice in a row, is never cheaper than inserting later.
EDITS = ("D", "IK", "IR", "K", "R")
BLOCK_SIZE = 4

# A state is the initial of the most recent role, or ^ at the start of a conversation.
STATES = "^sua"
# A turn is encoded as twice the index of its role initial in this string, plus 1 if truncated.
ROLE_INITIALS = "?sua"
# Symbol for a turn that must be deleted. It leaves the state unchanged, so it also serves as block
# padding, and its cost is excluded from the tables.
FORCED_DELETE = 2 * len(ROLE_INITIALS)

_NUM_SYMBOLS = FORCED_DELETE + 1
_EXPECTED_ROLE = {"^": "u", "s": "u", "u": "a", "a": "u"}
_MISSING_TURNS_AT_END = {"^": 0, "s": 2, "u": 1, "a": 0}


class EditTables:
    """Precomputed edit tables with vectorised lookups over many segments of symbols.

    Cost vectors are referenced by index; vector 0 represents the end of a conversation. Segments
    are concatenated in ``symbols`` and delimited by ``offsets``.
    """

    def __init__(self):
        vectors = [
            tuple(EDIT_COSTS["I"] * _MISSING_TURNS_AT_END[state] for state in STATES)
        ]
        transitions = []
        for remaining_costs in vectors:
            for symbol in range(_NUM_SYMBOLS):
                costs, edits, exit_states = zip(
                    *(
                        _find_best_edit(state, symbol, remaining_costs)
                        for state in STATES
                    )
                )
                normalised = tuple(cost - min(costs) for cost in costs)
                if normalised not in vectors:
                    vectors.append(normalised)
                transitions.append(
                    (vectors.index(normalised), min(costs), *edits, *exit_states)
                )
        self.vectors = np.array(vectors)
        transitions = np.array(transitions, np.int8).reshape(
            len(vectors), _NUM_SYMBOLS, -1
        )
        self._before = transitions[..., 0]
        self._cost = transitions[..., 1]
        self._edit, self._exit = np.split(transitions[..., 2:], 2, axis=2)

        # The first symbol is a block code's least significant digit, so blocks grow by prepending.
        entry_vectors, cost, exit_states = self._before, self._cost, self._exit
        for _ in range(BLOCK_SIZE - 1):
            exit_states = np.take_along_axis(
                exit_states[:, :, None], self._exit[entry_vectors], axis=3
            )
            exit_states = exit_states.reshape(len(vectors), -1, len(STATES))
            cost = (cost[..., None] + self._cost[entry_vectors]).reshape(
                len(vectors), -1
            )
            entry_vectors = self._before[entry_vectors].reshape(len(vectors), -1)
        self._block_before = entry_vectors
        self._block_cost = cost
        self._block_exit = exit_states

    def summarise(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Summarise each segment for every possible exit cost vector.

        Each summary holds the entry cost vector, followed by the exit state for each entry state.
        """
        blocks, block_offsets, _ = _pad_to_blocks(symbols, offsets)
        codes = blocks @ _NUM_SYMBOLS ** np.arange(BLOCK_SIZE)
        vectors = np.tile(
            np.arange(len(self.vectors), dtype=np.int8), (len(block_offsets) - 1, 1)
        )
        exit_states = np.tile(
            np.arange(len(STATES), dtype=np.int8), (*vectors.shape, 1)
        )
        for segment_ids, block_ids in _iter_blocks_in_lockstep(
            block_offsets, backward=True
        ):
            lookup_key = vectors[segment_ids], codes[block_ids, None]
            exit_states[segment_ids] = np.take_along_axis(
                exit_states[segment_ids], self._block_exit[lookup_key], axis=2
            )
            vectors[segment_ids] = self._block_before[lookup_key]
        return np.dstack([vectors, exit_states])

    def link(self, summaries: np.ndarray) -> tuple[list[int], list[int]]:
        """Return the entry states and exit cost vectors for one conversation's ordered segments."""
        summaries = summaries.reshape(-1, len(self.vectors), 1 + len(STATES))
        states, vectors = [0], [0]
        for summary in summaries[:0:-1]:
            vectors.append(int(summary[vectors[-1], 0]))
        vectors.reverse()
        for summary, vector in zip(summaries[:-1], vectors):
            states.append(int(summary[vector, 1 + states[-1]]))
        return states, vectors

    def trace(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        states: np.ndarray,
        vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each symbol's index into :data:`EDITS` and exit state, and each segment's cost.

        ``states`` holds the segments' entry states and ``vectors`` their exit cost vectors. The
        caller must handle any turns still missing at the end of a conversation.
        """
        blocks, block_offsets, positions = _pad_to_blocks(symbols, offsets)
        codes = blocks @ _NUM_SYMBOLS ** np.arange(BLOCK_SIZE)
        exit_vectors = np.empty(blocks.shape, np.int8)
        vector = vectors.copy()
        for segment_ids, block_ids in _iter_blocks_in_lockstep(
            block_offsets, backward=True
        ):
            exit_vectors[block_ids, -1] = vector[segment_ids]
            vector[segment_ids] = self._block_before[
                vector[segment_ids], codes[block_ids]
            ]
        entry_states = np.empty(len(blocks), np.int8)
        state = states.copy()
        for segment_ids, block_ids in _iter_blocks_in_lockstep(
            block_offsets, backward=False
        ):
            entry_states[block_ids] = state[segment_ids]
            state[segment_ids] = self._block_exit[
                exit_vectors[block_ids, -1], codes[block_ids], state[segment_ids]
            ]
        costs = segment_sums(
            self._block_cost[exit_vectors[:, -1], codes], block_offsets
        )
        costs += self.vectors[vector, states] - self.vectors[vectors, state]
        costs += EDIT_COSTS["D"] * segment_sums(symbols == FORCED_DELETE, offsets)

        for turn in range(BLOCK_SIZE - 1, 0, -1):
            exit_vectors[:, turn - 1] = self._before[
                exit_vectors[:, turn], blocks[:, turn]
            ]
        edits = np.empty_like(exit_vectors)
        exit_states = np.empty_like(exit_vectors)
        for turn in range(BLOCK_SIZE):
            lookup_key = exit_vectors[:, turn], blocks[:, turn], entry_states
            edits[:, turn], entry_states = (
                self._edit[lookup_key],
                self._exit[lookup_key],
            )
            exit_states[:, turn] = entry_states
        return edits.ravel()[positions], exit_states.ravel()[positions], costs


def _find_best_edit(
    state: str, symbol: int, remaining_costs: tuple[int, ...]
) -> tuple[int, int, int]:
    """Return the minimum cost from this turn on, the first optimal edit, and its exit state."""
    if symbol == FORCED_DELETE:
        return (
            remaining_costs[STATES.index(state)],
            EDITS.index("D"),
            STATES.index(state),
        )
    initial = ROLE_INITIALS[symbol // 2]
    candidates = []
    for edit_index, edit in enumerate(EDITS):
        last_role = state
        cost = 0 if edit == "D" else TRUNCATION_COST * (symbol % 2)
        for op in edit:
            if (
                op == "K"
                and initial != _EXPECTED_ROLE[last_role]
                and last_role + initial != "^s"
            ):
                cost = inf
            elif op != "D":
                last_role = initial if op == "K" else _EXPECTED_ROLE[last_role]
            cost += EDIT_COSTS[op]
        candidates.append(
            (
                cost + remaining_costs[STATES.index(last_role)],
                edit_index,
                STATES.index(last_role),
            )
        )
    return min(candidates)


def _pad_to_blocks(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad segments to whole blocks; return the blocks, block offsets and symbol positions."""
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets(-(-lengths // BLOCK_SIZE))
    positions = concat_ranges(BLOCK_SIZE * block_offsets[:-1], lengths)
    padded = np.full(BLOCK_SIZE * block_offsets[-1], FORCED_DELETE)
    padded[positions] = symbols
    return padded.reshape(-1, BLOCK_SIZE), block_offsets, positions


def _iter_blocks_in_lockstep(
    block_offsets: np.ndarray, backward: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """At each step, yield the indices of the unfinished segments and of their next blocks."""
    lengths = np.diff(block_offsets)
    segment_ids = np.arange(len(lengths))
    for step in range(lengths.max(initial=0)):
        segment_ids = segment_ids[lengths[segment_ids] > step]
        yield segment_ids, (
            block_offsets[segment_ids + 1] - 1 - step
            if backward
            else block_offsets[segment_ids] + step
        )
