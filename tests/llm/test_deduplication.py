import hashlib
import random

import numpy as np
import pytest

from cubeflow.llm import exact, near
from cubeflow.llm.components import components
from cubeflow.llm.shingles import shingle_set, word_numbers

SCHEMA = "doc_id long, text string, row long, doc string"


def made_up_texts(seed: int) -> list[tuple]:
    """Families of edited copies, with nulls, empty texts, repeated rows and repeated ids."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one two"), (1004, "One  TWO"), (None, "one two"), (1005, "x " * 5000)]
    for family in range(12):
        base = rng.choices(words, k=rng.randint(3, 120))
        for copy in range(rng.randint(1, 12)):
            text = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
            rows.append((family * 20 + copy, rng.choice([" ", "\n", "  "]).join(text)))
    rows += rows[:3] + rows[-4:] + [(5, "another text with the same id as one before it")]
    return [(*row, 7, "clashing") for row in rows]


def reached(rows: list[tuple], size: int, percent: int) -> dict[int, object]:
    sets = []
    for _, text, *_ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, row in zip(group, rows):
        least[g] = min(least.get(g, (True, 0)), (row[0] is None, row[0] or 0))
    return [(row[0], len(s), None if least[g][0] else least[g][1]) for row, g, s in zip(rows, group, sets)]


@pytest.mark.parametrize("limits", [{}, {"bucket_sets": 2, "family_shingles": 150}])
def test_near_duplicates_equal_all_pairs(spark, limits):
    rows = made_up_texts(1)
    found = near.mark_near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=4, **limits).collect()
    key = lambda x: tuple((v is None, v) for v in x)
    assert sorted(((r.doc.doc_id, r.n_shingles, r.component_id) for r in found), key=key) == sorted(reached(rows, 4, 80), key=key)


def test_one_near_duplicate_of_each_component_stays(spark):
    rows = made_up_texts(2)
    kept = near.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=4)
    components_of_words = {c for i, n, c in reached(rows, 4, 80) if n}
    assert kept.columns == ["doc_id", "text", "row", "doc"]
    assert {r.doc_id for r in kept.where("length(trim(text)) > 3").collect()} <= components_of_words
    assert near.drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketch_estimates_and_merges():
    rng = np.random.default_rng(3)
    numbers = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b, far = numbers[:1900], numbers[100:2000], numbers[1500:]
    sketches = [near.registers(x) for x in (a, b, far)]
    size = np.array([1900.0])
    assert near.may_reach(0.6, sketches[0][None], sketches[1][None], size, size)[0]
    assert not near.may_reach(0.6, sketches[0][None], sketches[2][None], size, np.array([1500.0]))[0]
    assert (near.registers(np.union1d(a, b)) == np.maximum(*sketches[:2])).all()


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 99}


def test_equal_texts(spark):
    rows = made_up_texts(4) + [(300 + i, "the same text " * 3 + " " * i, 0, "") for i in range(20)]
    result = exact.mark_exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), memory=2000).collect()
    groups = {}
    for row in rows:
        groups.setdefault("".join((row[1] or "").split()), []).append(row)
    assert len(result) == len(rows)
    for text, members in groups.items():
        best = min(members, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        found = [r for r in result if r.text_sha256 == digest]
        assert [r.group_size for r in found] == [len(members)] * len(members)
        assert {r.keep_id for r in found} == {best[0]} and [r.doc.doc_id for r in found if r.kept] == [best[0]]
    assert exact.drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).count() == len(groups)
    assert exact.mark_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_larger_than_memory_are_split():
    rng = random.Random(6)
    texts = [str(rng.randint(0, 300)).encode() * 50 for _ in range(2000)]
    records = [(i, hashlib.sha256(t).digest(), t) for i, t in enumerate(texts)]
    assert dict(exact.equal_groups(records, memory=1500)) == {i: texts.index(t) for i, t in enumerate(texts)}
    # Different texts with one hash are told apart by their contents.
    assert dict(exact.equal_groups([(0, b"h" * 32, b"a"), (1, b"h" * 32, b"b"), (2, b"h" * 32, b"a")], memory=1)) == {0: 0, 1: 1, 2: 0}


def test_shingles_do_not_depend_on_neighbouring_texts():
    import pyarrow as pa

    texts = ["A b", None, "", "b", "a  b c\x0bd e", "\u00e9t\u00e9 b", "x" * 3000]
    together = list(word_numbers(pa.array(texts)))
    alone = [next(word_numbers(pa.array([t], pa.string()))) for t in texts]
    assert [x.tolist() for x in together] == [x.tolist() for x in alone]
    assert [len(x) for x in together] == [2, 0, 0, 1, 5, 2, 1]
    assert together[0][1] == together[3][0] == together[4][1]
    assert len(shingle_set(together[4], 4)) == 2
