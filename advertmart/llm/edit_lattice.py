"""Find the minimum-cost edits that make turn roles alternate, using bidirectional Dijkstra.

Each lattice node is a (turns consumed, dialogue state) pair and each edge is one edit. The state
determines which role comes next, so the sequence of edit letters fully describes a repair.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

# The state is the last speaker's role. A valid conversation is empty or ends with the assistant.
STATES = NOBODY, SYSTEM, USER, ASSISTANT = range(4)
FINAL_STATES = (NOBODY, ASSISTANT)

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

# Valid transitions: (state, first letter of the turn's role) -> next state.
_TRANSITIONS = {
    (NOBODY, "s"): SYSTEM,
    **{(state, "u"): USER for state in (NOBODY, SYSTEM, ASSISTANT)},
    (USER, "a"): ASSISTANT,
}

Node = tuple[int, int]


class TurnFeatures(NamedTuple):
    """The properties of a turn that the search depends on."""

    initial: str
    fault: str | None


class Edge(NamedTuple):
    letter: str
    cost: int
    node: Node


class Route(NamedTuple):
    cost: int
    audit: str


def expected_next_state(state: int) -> int:
    """Return the state after inserting a turn or reassigning its role."""
    return ASSISTANT if state == USER else USER


def state_after(state: int, role_initial: str) -> int | None:
    """Return the state after keeping a turn, or None if the transition is invalid."""
    return _TRANSITIONS.get((state, role_initial))


@lru_cache(maxsize=512)
def cheapest_route(
    shapes: tuple[TurnFeatures, ...], entry: int = NOBODY, exit_state: int | None = None
) -> Route | None:
    """Return the minimum-cost edit sequence from state ``entry``, or None if there is none.

    Ties go to the lexicographically smallest audit string. The edits complete the conversation or,
    if ``exit_state`` is given, reach that state on the last turn. In that case no audit string is a
    prefix of another, so those of adjacent segments can be compared segment by segment.
    """
    lattice = _Lattice(shapes, inserts_at_end=exit_state is None)
    exit_states = FINAL_STATES if exit_state is None else [exit_state]
    forward = _DijkstraSearch([(0, entry)], lattice.leaving)
    reverse = _DijkstraSearch(
        [(len(shapes), state) for state in exit_states], lattice.arriving
    )
    best_cost = reverse.reached.get((0, entry), math.inf)
    # Continue on ties with the best cost so that every node on every shortest path is settled.
    while (
        forward.heap
        and reverse.heap
        and forward.heap[0][0] + reverse.heap[0][0] <= best_cost
    ):
        active, opposite = sorted(
            (forward, reverse), key=lambda search: search.heap[0][0]
        )
        for node in active.settle_next():
            best_cost = min(
                best_cost, active.reached[node] + opposite.reached.get(node, math.inf)
            )
    if best_cost == math.inf:
        return None

    cost_to_go = _costs_to_go(forward, reverse, lattice, best_cost)
    node, letters = (0, entry), []
    while node[0] < len(shapes) or cost_to_go[node]:
        edges = lattice.leaving(node)
        letter, _, node = min(
            e for e in edges if cost_to_go.get(e.node) == cost_to_go[node] - e.cost
        )
        letters.append(letter)
    return Route(best_cost, "".join(letters))


class _Lattice:
    def __init__(self, shapes: Sequence[TurnFeatures], inserts_at_end: bool):
        self.shapes = shapes
        self.gaps = len(shapes) + inserts_at_end

    def leaving(self, node: Node) -> Iterator[Edge]:
        position, state = node
        if position < self.gaps:
            yield Edge(INSERT, COSTS[INSERT], (position, expected_next_state(state)))
        if position < len(self.shapes):
            for prev_state, letter, cost, next_state in _candidate_edits(
                self.shapes[position]
            ):
                if prev_state == state:
                    yield Edge(letter, cost, (position + 1, next_state))

    def arriving(self, node: Node) -> Iterator[Edge]:
        position, state = node
        for prev_state in STATES if position < self.gaps else ():
            if expected_next_state(prev_state) == state:
                yield Edge(INSERT, COSTS[INSERT], (position, prev_state))
        if position:
            for prev_state, letter, cost, next_state in _candidate_edits(
                self.shapes[position - 1]
            ):
                if next_state == state:
                    yield Edge(letter, cost, (position - 1, prev_state))


@lru_cache(maxsize=512)
def _candidate_edits(shape: TurnFeatures) -> list[tuple[int, str, int, int]]:
    """List the possible edits for a turn as (previous state, edit letter, cost, next state)."""
    edits = [(state, DELETE, COSTS[DELETE], state) for state in STATES]
    if shape.fault not in (BLANK, DUPLICATE):
        penalty = TRUNCATION_COST * (shape.fault == TRUNCATED)
        for state in STATES:
            edits.append(
                (state, REROLE, COSTS[REROLE] + penalty, expected_next_state(state))
            )
            if (next_state := state_after(state, shape.initial)) is not None:
                edits.append((state, KEEP, COSTS[KEEP] + penalty, next_state))
    return edits


class _DijkstraSearch:
    """Dijkstra's search in one direction. ``reached`` holds the lowest known cost of each node."""

    def __init__(
        self, sources: Sequence[Node], edges: Callable[[Node], Iterable[Edge]]
    ):
        self.heap = sorted((0, node) for node in sources)
        self.edges = edges
        self.reached = dict.fromkeys(sources, 0)

    def settle_next(self) -> Iterator[Node]:
        """Pop the lowest-cost node, relax its edges and yield the nodes whose cost improved."""
        cost, node = heappop(self.heap)
        for edge in self.edges(node) if cost == self.reached[node] else ():
            if cost + edge.cost < self.reached.get(edge.node, math.inf):
                self.reached[edge.node] = cost + edge.cost
                heappush(self.heap, (cost + edge.cost, edge.node))
                yield edge.node


def _costs_to_go(
    forward: _DijkstraSearch,
    reverse: _DijkstraSearch,
    lattice: _Lattice,
    best_cost: int,
) -> dict:
    """Propagate the reverse search's costs from each optimal meeting node back to the source."""
    cost_to_go = dict(reverse.reached)
    cost_from_source = forward.reached
    stack = [
        node
        for node in cost_from_source
        if cost_from_source[node] + cost_to_go.get(node, math.inf) == best_cost
    ]
    while stack:
        node = stack.pop()
        for _, cost, predecessor in lattice.arriving(node):
            is_tight = (
                cost_from_source.get(predecessor) == cost_from_source[node] - cost
            )
            if is_tight and cost_to_go.get(predecessor) != cost_to_go[node] + cost:
                cost_to_go[predecessor] = cost_to_go[node] + cost
                stack.append(predecessor)
    return cost_to_go
