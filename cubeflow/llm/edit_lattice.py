"""The cheapest edits that make the roles of a conversation alternate.

A node of the lattice is a number of turns read and a state: what roles were written so
far. Edits lead from node to node. Two searches, one from each end, meet in the middle.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

# States: nothing written yet, then the role written last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A conversation may end where these stand: one that is empty, or one that was answered.
FINAL = (START, ASSISTANT)
#: The role that each state lets a rewritten or new turn have.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

# What a turn is, as one character: the first letter of its role, a capital where its
# text is cut off, or UNFIT where it has to go. OTHER stands for roles that no place allows.
UNFIT, OTHER = "-", "o"
REWRITE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: Longer conversations are searched in blocks of this many turns, for each state between them.
BLOCK_TURNS = 512

Node = tuple[int, int]
Path = tuple[int, str]


def _edits(turns: str) -> tuple[dict[Node, list[tuple[Node, int, str]]], dict[Node, list[tuple[Node, int, str]]]]:
    """The edits that leave each node, and those that reach it: (other node, cost, initial)."""
    leave: dict[Node, list] = {}
    reach: dict[Node, list] = {}

    def edge(a: Node, b: Node, cost: int, initial: str) -> None:
        leave.setdefault(a, []).append((b, cost, initial))
        reach.setdefault(b, []).append((a, cost, initial))

    for i in range(len(turns) + 1):
        for state, role in NEXT.items():
            edge((i, state), (i, role), INSERT, "I")
            if i == len(turns):
                continue
            edge((i, state), (i + 1, state), DELETE, "D")
            if turns[i] == UNFIT:
                continue
            extra = CUT_OFF if turns[i].isupper() else 0
            edge((i, state), (i + 1, role), REWRITE + extra, "R")
            kept = KEPT.get((state, turns[i].lower()))
            if kept is not None:
                edge((i, state), (i + 1, kept), extra, "K")
    return leave, reach


class _Search:
    """One of the two searches. Nodes of equal cost are taken in the order in which edits
    without cost lead on, so a node's path is final when it is taken."""

    def __init__(self, edges: dict, sources: list[Node], forward: bool) -> None:
        self.edges, self.forward = edges, forward
        self.paths: dict[Node, Path] = {node: (0, "") for node in sources}
        self.heap = [self._key(0, node) for node in sources]
        self.done: set[Node] = set()

    def _key(self, cost: int, node: Node) -> tuple[int, int, Node]:
        return cost, node[0] if self.forward else -node[0], node

    def lowest(self) -> float:
        while self.heap and self.heap[0][2] in self.done:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def advance(self) -> list[Node]:
        """Takes the next node; returns the nodes whose paths it made better."""
        node = heappop(self.heap)[2]
        self.done.add(node)
        cost, audit = self.paths[node]
        better = []
        for other, more, initial in self.edges.get(node, ()):
            path = cost + more, audit + initial if self.forward else initial + audit
            if other not in self.paths or path < self.paths[other]:
                self.paths[other] = path
                heappush(self.heap, self._key(path[0], other))
                better.append(other)
        return better


@lru_cache(maxsize=1 << 14)
def _between(turns: str, source: int, targets: tuple[int, ...]) -> Path | None:
    """The cheapest edits of ``turns`` from one state to any of others; of equal cost, the first by alphabet."""
    leave, reach = _edits(turns)
    ahead = _Search(leave, [(0, source)], True)
    back = _Search(reach, [(len(turns), state) for state in targets], False)
    best = min((0 for node in back.paths if node in ahead.paths), default=float("inf"))
    # Paths as cheap as the best one are all finished before one is chosen.
    while (a := ahead.lowest()) + (b := back.lowest()) <= best and min(a, b) < float("inf"):
        search, other = (ahead, back) if a <= b else (back, ahead)
        for node in search.advance():
            if node in other.paths:
                best = min(best, search.paths[node][0] + other.paths[node][0])
    meeting = ahead.paths.keys() & back.paths.keys()
    return min(((ahead.paths[n][0] + back.paths[n][0], ahead.paths[n][1] + back.paths[n][1]) for n in meeting), default=None)


def cheapest_edits(turns: str) -> Path:
    """Cost and audit (the initials of the edits in order) for a conversation, a character for each turn."""
    reached: dict[int, Path] = {START: (0, "")}
    starts = range(0, max(len(turns), 1), BLOCK_TURNS)
    for start in starts:
        block = turns[start : start + BLOCK_TURNS]
        following: dict[int, Path] = {}
        for targets in [FINAL] if start == starts[-1] else [(state,) for state in NEXT]:
            paths = [(reached[state], _between(block, state, targets)) for state in reached]
            joined = [(before[0] + path[0], before[1] + path[1]) for before, path in paths if path]
            if joined:
                following[targets[-1]] = min(joined)
        reached = following
    return reached[FINAL[-1]]
