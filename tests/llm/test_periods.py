import random
import re

from cubeflow.llm.periods import find_runs, mark_runs


def runs_by_trying_all_periods(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)]
        for stretch in re.finditer("1+", "".join(str(int(s)) for s in same)):
            length = stretch.end() - stretch.start() + period
            if length >= max(24, 3 * period):
                found.setdefault((stretch.start(), length), period)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive_text(draw: random.Random) -> list[bytes]:
    words: list[bytes] = []
    kinds = draw.choice([1, 2, 3, 1000])
    for _ in range(draw.randrange(8)):
        if words and draw.random() < 0.5:
            part = words[-draw.randrange(1, 60) :]
            words += (part * draw.randrange(1, 6))[: draw.randrange(1, 200)]
        else:
            words += [b"%d" % draw.randrange(kinds) for _ in range(draw.randrange(1, 40))]
    return words


def test_runs_equal_those_of_all_periods():
    draw = random.Random(4)
    found = 0
    for _ in range(300):
        texts = [repetitive_text(draw) for _ in range(draw.randrange(1, 6))]
        for words, runs in zip(texts, find_runs(texts)):
            assert [tuple(run) for run in runs.tolist()] == runs_by_trying_all_periods(words)
            found += len(runs)
    assert found > 300


def test_odd_texts_and_columns(spark):
    verse = " ".join(f"w{i}" for i in range(9))
    texts = [None, "", " \n\t ", "to be " * 11 + "to", f"start {verse}\n{verse}  {verse} end", "é b " * 30, "tick " * 50_000, "tick " * 50_000]
    frame = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "id long, text string, n_words long, runs string")
    rows = {r.doc.id: r for r in mark_runs(frame).collect()}
    assert [len(rows[i].runs) for i in range(8)] == [0, 0, 0, 0, 1, 1, 1, 1]
    assert [rows[i].n_words for i in range(5)] == [0, 0, 0, 23, 29]
    assert tuple(rows[4].runs[0]) == (1, 27, 9) and rows[4].collapsed == f"start {verse} end"
    assert rows[5].collapsed == "é b" and tuple(rows[6].runs[0]) == (0, 50_000, 1) and rows[6].collapsed == "tick"
    assert rows[3].collapsed == texts[3] and rows[0].collapsed == ""
    assert rows[7].doc.runs == "x" and rows[7].runs == rows[6].runs
    assert mark_runs(frame.limit(0)).count() == 0
