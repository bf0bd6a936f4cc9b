"""Find the minimum-cost edits that make a conversation's roles alternate, using dynamic programming over runs.

Each row is reduced to a *symbol*: its role initial and its fault. Each symbol has a min-plus matrix holding the cost of
consuming such a row between any two states of the role automaton. Equal consecutive symbols form a run, whose cost is
computed by binary exponentiation with cached matrix powers. The edits are then reconstructed from the first row onward
by repeatedly splitting each power in half.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby, product
from math import inf
from operator import add
from typing import NamedTuple

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Transition table for (s?(ua)+)?: for each state, maps a role initial to the next state. The start state is 0.
TRANSITIONS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ACCEPTING_STATES = (0, 3)
STATES = range(len(TRANSITIONS))

# The common exit state of all paths that close a conversation.
CLOSED_STATE = ACCEPTING_STATES[-1]

# The only role that an insert or rerole edit may write in each state.
EXPECTED_ROLES = ("user", "user", "assistant", "user")

Symbol = tuple[str, str | None]
Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]


@dataclass(frozen=True)
class Costs:
    """The cost of each edit, and the penalty for retaining a ``truncated`` row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or not all(
            isinstance(cost, int) and cost >= 0 for cost in astuple(self)
        ):
            raise ValueError(
                "Costs are whole numbers from 0, and an insertion costs 1 or more"
            )


class Edit(NamedTuple):
    """One edit: its ``letter`` (Delete, Insert, Keep or Rerole), and the source ``row`` and new ``role``, if any."""

    letter: str
    row: int | None
    role: str | None
    cost: int


class BlockPath(NamedTuple):
    """The minimum-cost path through a block of rows between two states, and the number of ``turns`` it outputs."""

    entry: int
    exit: int
    cost: int
    turns: int


class RoleEditor:
    """Finds minimum-cost edit sequences, breaking ties lexicographically by edit letter."""

    def __init__(self, costs: Costs):
        self._costs = costs
        self._powers: dict[tuple[Symbol, int], Matrix] = {}

    def edits(
        self, symbols: Sequence[Symbol], entry: int = 0, exit_state: int | None = None
    ) -> list[Edit]:
        """Return the optimal edits from state ``entry`` to ``exit_state``, or to any accepting state if it is None."""
        final_costs = (
            self._with_insertions(_terminal_costs(*ACCEPTING_STATES))
            if exit_state is None
            else _terminal_costs(exit_state)
        )
        edits, state = self._unrolled(self._leaps(symbols, final_costs)[1], entry)
        while exit_state is None and state not in ACCEPTING_STATES:
            edits.append(Edit("I", None, EXPECTED_ROLES[state], self._costs.insert))
            state = _next_expected_state(state)
        return edits

    def crossings(self, symbols: Sequence[Symbol]) -> list[BlockPath]:
        """Return the optimal path through a block for each feasible entry and exit state, sorted by edit letters."""
        paths = []
        for exit_state in STATES:
            costs, segments = self._leaps(symbols, _terminal_costs(exit_state))
            for entry in (state for state in STATES if costs[state] < inf):
                letters = "".join(
                    edit.letter for edit in self._unrolled(segments, entry)[0]
                )
                paths.append(
                    (
                        letters,
                        BlockPath(
                            entry,
                            exit_state,
                            costs[entry],
                            len(letters) - letters.count("D"),
                        ),
                    )
                )
        return [path for _, path in sorted(paths)]

    def _leaps(
        self, symbols: Sequence[Symbol], cost_to_go: Vector
    ) -> tuple[Vector, list[tuple[Symbol, int, Vector]]]:
        """Run the backward pass, returning the total cost from each state and the segments in reverse order.

        A segment covers ``2 ** exponent`` rows of one symbol and records the cost-to-go after them.
        """
        segments = []
        for symbol, run in groupby(map(_canonicalise_symbol, reversed(symbols))):
            length = sum(1 for _ in run)
            for exponent in range(length.bit_length()):
                if length >> exponent & 1:
                    segments.append((symbol, exponent, cost_to_go))
                    cost_to_go = _min_plus_product(
                        self._power(symbol, exponent), cost_to_go
                    )
        return cost_to_go, segments

    def _unrolled(
        self, segments: list[tuple[Symbol, int, Vector]], state: int
    ) -> tuple[list[Edit], int]:
        edits, row, stack = [], 0, list(segments)
        while stack:
            symbol, exponent, costs_after = stack.pop()
            if exponent:
                midpoint_costs = _min_plus_product(
                    self._power(symbol, exponent - 1), costs_after
                )
                stack += [
                    (symbol, exponent - 1, costs_after),
                    (symbol, exponent - 1, midpoint_costs),
                ]
                continue
            costs_before = _min_plus_product(self._power(symbol, 0), costs_after)
            moves = [
                ("I", self._costs.insert, _next_expected_state(state)),
                *self._moves(symbol, state),
            ]
            _, letter, cost, target = min(
                (
                    cost + (costs_before if letter == "I" else costs_after)[target],
                    letter,
                    cost,
                    target,
                )
                for letter, cost, target in moves
            )
            role = EXPECTED_ROLES[state] if letter in "IR" else None
            edits.append(Edit(letter, None if letter == "I" else row, role, cost))
            state = target
            if letter == "I":
                stack.append((symbol, 0, costs_after))
            else:
                row += 1
        return edits, state

    def _moves(self, symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield the letter, cost and next state of each edit that can consume a row."""
        initial, fault = symbol
        yield "D", self._costs.delete, state
        if fault in (None, TRUNCATED):
            penalty = self._costs.truncated if fault else 0
            if initial in TRANSITIONS[state]:
                yield "K", penalty, TRANSITIONS[state][initial]
            yield "R", self._costs.rerole + penalty, _next_expected_state(state)

    def _power(self, symbol: Symbol, exponent: int) -> Matrix:
        """Return the cost matrix for ``2 ** exponent`` rows of one symbol, allowing insertions before each row."""
        if (symbol, exponent) not in self._powers:
            if exponent:
                half = self._power(symbol, exponent - 1)
                columns = (_min_plus_product(half, column) for column in zip(*half))
            else:
                columns = (
                    self._with_insertions(self._taking(symbol, target))
                    for target in STATES
                )
            self._powers[symbol, exponent] = tuple(zip(*columns))
        return self._powers[symbol, exponent]

    def _taking(self, symbol: Symbol, target: int) -> Vector:
        costs_by_state = (
            [
                cost
                for _, cost, next_state in self._moves(symbol, state)
                if next_state == target
            ]
            for state in STATES
        )
        return tuple(min(costs, default=inf) for costs in costs_by_state)

    def _with_insertions(self, cost_to_go: Vector) -> Vector:
        for _ in STATES:
            cost_to_go = tuple(
                min(
                    cost_to_go[state],
                    self._costs.insert + cost_to_go[_next_expected_state(state)],
                )
                for state in STATES
            )
        return cost_to_go


def select_block_paths(
    blocks: Sequence[Sequence[BlockPath]],
    entry: int = 0,
    exit_state: int = CLOSED_STATE,
) -> list[BlockPath]:
    """Select one path per block to minimise the total cost from ``entry`` to ``exit_state``.

    ``blocks`` holds the :meth:`RoleEditor.crossings` of consecutive blocks. All paths through a block consume the same
    rows, so no edit sequence is a prefix of another, and taking the first minimum in each block gives the
    lexicographically smallest sequence overall. For a whole conversation, end ``blocks`` with :func:`get_closing_paths`.
    """
    costs_to_go = [_terminal_costs(exit_state)]
    for block in reversed(blocks):
        costs_by_state = (
            [
                path.cost + costs_to_go[-1][path.exit]
                for path in block
                if path.entry == state
            ]
            for state in STATES
        )
        costs_to_go.append(tuple(min(costs, default=inf) for costs in costs_by_state))
    selected, state = [], entry
    for block, costs_after in zip(blocks, reversed(costs_to_go[:-1])):
        selected.append(
            min(
                (path for path in block if path.entry == state),
                key=lambda path: path.cost + costs_after[path.exit],
            )
        )
        state = selected[-1].exit
    return selected


def merge_block_paths(blocks: Sequence[Sequence[BlockPath]]) -> list[BlockPath]:
    """Merge consecutive blocks into one set of paths. Paths with the same entry state are sorted by edit letters."""
    paths = []
    for entry, exit_state in product(STATES, STATES):
        selected = select_block_paths(blocks, entry, exit_state)
        if selected[-1].exit == exit_state:
            merged = BlockPath(
                entry,
                exit_state,
                sum(path.cost for path in selected),
                sum(path.turns for path in selected),
            )
            paths.append(
                ([block.index(path) for block, path in zip(blocks, selected)], merged)
            )
    return [path for _, path in sorted(paths)]


def get_closing_paths(editor: RoleEditor) -> list[BlockPath]:
    """Return, for each state, the path that closes the conversation without consuming any rows."""
    closing_edits = ((state, editor.edits([], state)) for state in STATES)
    return [
        BlockPath(state, CLOSED_STATE, sum(edit.cost for edit in edits), len(edits))
        for state, edits in closing_edits
    ]


def _canonicalise_symbol(symbol: Symbol) -> Symbol:
    """Map symbols that are edited identically to one canonical symbol, which lengthens runs and bounds the cache."""
    initial, fault = symbol
    return (
        ("", BLANK)
        if fault in (BLANK, DUPLICATE)
        else (initial if initial in ("s", "u", "a") else "", fault)
    )


def _next_expected_state(state: int) -> int:
    return TRANSITIONS[state][EXPECTED_ROLES[state][0]]


def _terminal_costs(*states: int) -> Vector:
    return tuple(0 if state in states else inf for state in STATES)


def _min_plus_product(matrix: Matrix, vector: Vector) -> Vector:
    return tuple([min(map(add, row, vector)) for row in matrix])
