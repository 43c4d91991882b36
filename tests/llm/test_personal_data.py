"""All addresses, numbers and accounts here are made up for the tests."""

import random
import re

from cubeflow.llm.personal_data import find_personal_data


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) < 256 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def plain_search(text: str | None) -> list[tuple]:
    spans = [
        (m.start(), order, m.end(), kind)
        for order, (kind, (pattern, valid)) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if valid(m.group())
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def found(spark, texts: list) -> dict[int, list]:
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    return {r.doc.id: r.spans for r in rows}


def test_certain_spans_equal_a_plain_search(spark):
    draw = random.Random(3)
    atoms = "a b.c @ . % + - 1 23 4 255 300 ( ) é 😀 @x.y 4111111111111111 .1.2.3 00".split() + [" ", "  ", "\n", "+1 ", "4111 1111 1111 1111"]
    texts = ["".join(draw.choice(atoms) for _ in range(draw.randrange(60))) for _ in range(2000)]
    texts += [None, "", "+1 202 555 0143 " * 2000, "4111 1111 1111 1111 " * 2]
    spans = found(spark, texts)
    assert {i: [(s.kind, s.start, s.end) for s in spans[i] if s.certain] for i in spans} == {i: plain_search(t) for i, t in enumerate(texts)}


def test_checksums_and_context_decide_on_the_rest(spark):
    texts = [
        "Call (202) 555-0143 or pay to DE89 3704 0044 0532 0130 00.",
        "Part (202) 555-0143, batch DE88 3704 0044 0532 0130 00, item 123-45-6789.",
        "His SSN is 123-45-6789, not 000-45-6789.",
        "Phone +1 (202) 555-0143",
    ]
    kinds = {i: [(s.kind, texts[i][s.start : s.end]) for s in spans] for i, spans in found(spark, texts).items()}
    assert kinds == {
        0: [("local_phone", "(202) 555-0143"), ("account", "DE89 3704 0044 0532 0130 00")],
        1: [],
        2: [("social_security", "123-45-6789")],
        3: [("phone", "+1 (202) 555-0143")],
    }


def test_very_long_texts_and_clashing_columns(spark):
    texts = ["x" * 300_000, "1" * 300_000, "1." * 100_000, "a@b.c," * 50_000, "1 " * 200_000]
    assert [len(s) for _, s in sorted(found(spark, texts).items())] == [0, 0, 25_000, 50_000, 0]
    frame = spark.createDataFrame([("a@b.cd", 1, 2), ("a@b.cd", 1, 2), (None, 1, 2)], "body string, text long, spans long")
    rows = find_personal_data(frame, "body").collect()
    assert sorted(len(r.spans) for r in rows) == [0, 1, 1] and {r.doc.spans for r in rows} == {2}
    assert find_personal_data(frame.limit(0), "body").count() == 0


def test_nothing_runs_in_python(spark):
    plan = find_personal_data(spark.createDataFrame([("a",)], "text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
