"""Min-plus transition matrices: the minimum-cost edits that take a turn sequence from one dialogue state to another.

Each turn is encoded as one symbol: ``s``, ``u``, ``a`` or ``x`` for its role, uppercase if truncated, or ``-`` if it
must be deleted. A matrix has one row per state, holding the best path to each reachable state. A path's edit script
is stored as a rope, so concatenation copies neither operand. Paths in a row are sorted by edit script. No script in a
row is a prefix of another, so products preserve this order and ties are broken without traversing a rope.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from spinledger.llm.re_pair import re_pair

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Costs to keep, relabel, delete or insert a turn, plus a penalty for retaining a truncated turn.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

TURN_SYMBOLS = "suaxSUAX-"

# Maps (current state, role initial) to the next state.
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

type Rope = str | tuple[Rope, Rope]
type Way = tuple[int, int, Rope]
"""A path, represented as (target state, cost, edit script)."""
type Matrix = Sequence[Sequence[Way]]

# Transitions from each state to END that insert the turns needed to complete the dialogue.
CLOSING_MATRIX: Matrix = [
    [(END, EDIT_COSTS["I"] * n_missing, "I" * n_missing)] for n_missing in (0, 2, 1, 0)
]


def build_transition_matrices(sequences: Sequence[str]) -> list[Matrix]:
    """Build one matrix per turn sequence, using a shared Re-Pair grammar to compute each rule's product only once."""
    rules, compressed = re_pair(
        (map(TURN_SYMBOLS.index, turn_symbols) for turn_symbols in sequences),
        len(TURN_SYMBOLS),
    )
    symbol_matrices = [
        [_select_best_paths(_enumerate_edits(state, symbol)) for state in range(END)]
        for symbol in TURN_SYMBOLS
    ]
    for first, second in rules:
        symbol_matrices.append(product(symbol_matrices[first], symbol_matrices[second]))
    return [
        reduce(product, (symbol_matrices[symbol_id] for symbol_id in symbol_ids))
        for symbol_ids in compressed
    ]


def product(first: Matrix, second: Matrix) -> Matrix:
    """Return the min-plus product, which is the matrix for the concatenation of two turn sequences."""
    return [
        _select_best_paths(
            (state, cost + next_cost, (edits, next_edits))
            for mid_state, cost, edits in row
            for state, next_cost, next_edits in second[mid_state]
        )
        for row in first
    ]


def get_min_cost_path(
    matrix: Matrix, start_state: int, target_state: int
) -> tuple[int, str]:
    """Return the cost and edit script of the minimum-cost path between two states."""
    (row,) = (
        product([matrix[start_state]], CLOSING_MATRIX)
        if target_state == END
        else [matrix[start_state]]
    )
    cost, rope = next(
        (cost, rope) for state, cost, rope in row if state == target_state
    )
    leaves, stack = [], [rope]
    while stack:
        rope = stack.pop()
        if isinstance(rope, str):
            leaves.append(rope)
        else:
            stack += reversed(rope)
    return cost, "".join(leaves)


def replay_edits(
    turn_symbols: str, start_state: int, edits: str
) -> Iterator[tuple[int | None, str | None]]:
    """Apply an edit script, yielding each output turn's input index (None if inserted) and new role (None if kept)."""
    state = start_state
    turn_indices = iter(range(len(turn_symbols)))
    for edit in edits:
        turn_idx = None if edit == "I" else next(turn_indices)
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            state = _TRANSITIONS[
                state, role[0] if role else turn_symbols[turn_idx].lower()
            ]
            yield turn_idx, role


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _enumerate_edits(state: int, symbol: str) -> list[Way]:
    """List all valid edits of one turn, each preceded by up to two insertions. A third would only revisit a state."""
    paths = []
    for insertions in ("", "I", "II"):
        next_state = _TRANSITIONS[state, _expected_role(state)[0]]
        target_by_edit = {
            "D": state,
            "K": _TRANSITIONS.get((state, symbol.lower())),
            "R": None if symbol == "-" else next_state,
        }
        for edit, target_state in target_by_edit.items():
            if target_state is not None:
                penalty = TRUNCATION_COST if symbol.isupper() and edit != "D" else 0
                paths.append(
                    (
                        target_state,
                        sum(map(EDIT_COSTS.get, insertions + edit)) + penalty,
                        insertions + edit,
                    )
                )
        state = next_state
    return sorted(paths, key=lambda path: path[2])


def _select_best_paths(paths: Iterable[Way]) -> list[Way]:
    """Select the first minimum-cost path to each state from paths sorted by edit script, preserving their order."""
    best_by_state: dict[int, Way] = {}
    for path in paths:
        state, cost, _ = path
        if state not in best_by_state or cost < best_by_state[state][1]:
            best_by_state.pop(state, None)
            best_by_state[state] = path
    return list(best_by_state.values())
