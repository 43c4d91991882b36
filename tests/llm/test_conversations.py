"""All conversations here are made up for the tests."""

import itertools
import random

import pytest

from cubeflow.llm import edit_lattice
from cubeflow.llm.conversations import repair_conversations
from cubeflow.llm.edit_lattice import FINAL, INSERT, KEPT, NEXT, START, cheapest_edits


def by_trying_all_edits(turns: str) -> tuple[int, str]:
    """The least (cost, audit) of each state, turn by turn."""
    best = {START: (0, "")}
    for turn in [None, *turns]:
        reached: dict = {}
        if turn is None:
            reached = best
        for state, (cost, audit) in best.items() if turn else ():
            cut = 3 if turn.isupper() else 0
            options = [(state, cost + 4, audit + "D")]
            if turn != "-":
                options.append((NEXT[state], cost + 3 + cut, audit + "R"))
                if (state, turn.lower()) in KEPT:
                    options.append((KEPT[state, turn.lower()], cost + cut, audit + "K"))
            for other, *path in options:
                reached[other] = min(reached.get(other, tuple(path)), tuple(path))
        for _, state in itertools.product(range(4), range(4)):
            if state in reached:
                path = reached[state][0] + INSERT, reached[state][1] + "I"
                reached[NEXT[state]] = min(reached.get(NEXT[state], path), path)
        best = reached
    return min(best[state] for state in FINAL if state in best)


@pytest.mark.parametrize("block", [3, 512])
def test_edits_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(edit_lattice, "BLOCK_TURNS", block)
    draw = random.Random(block)
    for _ in range(1500):
        turns = "".join(draw.choice("uuaasUAS-o") for _ in range(draw.randrange(14)))
        assert cheapest_edits(turns) == by_trying_all_edits(turns), turns


def repaired(spark, turns: list[tuple]) -> dict[int, tuple]:
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, report string")
    result: dict = {}
    texts: list = []
    for row in repair_conversations(frame).collect():
        if row.report:
            result[row.conversation] = (texts, row.report)
            texts = []
        else:
            texts.append(f"{row.role}:{row.text}")
    return result


def test_repairs(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Why?"), (2, 2, "user", "And how?"), (2, 3, "assistant", "So."),
        (3, 0, "user", "Why?"), (3, 0, "user", "Why?"), (3, 1, "assistant", " \n"), (3, 2, "assistant", "So."),
        (4, None, None, None), (4, None, "user", None),
        (5, 7, "assistant", "cut off in the"),
        (6, 0, "tool", "Why?"), (6, 1, "assistant", "So."),
    ]  # (conversation, turn, role, text)
    result = repaired(spark, [(*t, "x") for t in turns])
    assert {k: (texts, report.cost, report.audit) for k, (texts, report) in result.items()} == {
        1: (["system:Be kind.", "user:Why?", "assistant:So."], 0, "KKK"),
        2: (["user:Why?", "assistant:", "user:And how?", "assistant:So."], 3, "KIKK"),
        3: (["user:Why?", "assistant:So."], 8, "KDDK"),
        4: ([], 8, "DD"),
        5: ([], 4, "D"),
        6: (["user:Why?", "assistant:So."], 3, "RK"),
    }
    assert tuple(result[2][1])[:5] == (1, 0, 0, 0, 1)
    assert tuple(result[3][1])[:5] == (0, 1, 1, 0, 2)
    assert tuple(result[4][1])[:5] == (0, 2, 0, 0, 1)
    assert repaired(spark, [(9, 0, "user", "Why?", "x")][:0]) == {}


def test_a_long_conversation(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"{i} " + "text " * 300 + ".", "x") for i in range(30_000) if i != 7001]
    texts, report = repaired(spark, turns)[1]
    assert (report.gaps, report.cost, len(texts)) == (1, 3, 30_000)
    assert texts[7001] == "assistant:" and texts[7002].startswith("user:7002 ")
