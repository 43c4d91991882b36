"""Finds personal data: patterns propose spans, checksums confirm them, and the words before them adjust their score.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeflow.llm.tables import computed_once, set_aside

# Every pattern is written so that the engine passes a text once: a match cannot start
# inside a run that was tried already, and what was taken is never given back.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NATIONAL_PHONE = r"(?<![0-9+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}(?![0-9-])"
SOCIAL_SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
#: Countries by the length of their international bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE ME RS",
    23: "AE GI IL",
    24: "CZ ES PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL CY HU LB PL",
    29: "BR EG",
    31: "MT",
}
_ACCOUNTS = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items()]
ACCOUNT = f"(?<![A-Za-z0-9])(?:{'|'.join(_ACCOUNTS)})(?![A-Za-z0-9])"
#: The parts of an address that each fit into a byte.
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|\z)){4}\z"

#: How many characters before a span are read for words that tell what it is.
CONTEXT = 40
#: Running totals are taken over parts of this many elements, then over the parts.
PART = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digits_between(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(least, most)


def _is_card(match: Column) -> Column:
    return _digits_between(12, 19)(match) & F.call_function("luhn_check", _digits(match))


def _is_account(match: Column) -> Column:
    """Whether the number, with its first four characters moved to its end and letters
    read as 10 to 35, leaves 1 when divided by 97."""
    compact = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4))), "")
    digit = lambda c: c.between("0", "9")
    join = lambda rest, c: F.when(digit(c), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(moved, F.lit(0), join) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A match of ``pattern`` that is ``valid`` scores ``score``, and ``lift`` more if a word of
    ``context`` stands shortly before it. Matches of ``certain`` kinds count whatever they score.
    No text without the character ``needs`` has a match."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    lift: float = 0.4
    certain: bool = True
    needs: str = ""


def _any(match: Column) -> Column:
    return F.lit(True)


_CALL = r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|t[ée]l[ée]phone|tel[ée]fono)\b"
KINDS = (
    Kind("email", EMAIL, _any, 0.9, r"(?i)\b(?:e-?mail|contact|write to|correo|courriel)\b", 0.1, needs="@"),
    Kind("ip", IP_ADDRESS, lambda match: match.rlike(IP_PARTS), 0.6, r"(?i)\b(?:ip|address|host|server|login)\b", needs="."),
    Kind("card", CARD, _is_card, 0.6, r"(?i)\b(?:card|visa|mastercard|credit|debit|karte|carte|tarjeta)\b"),
    Kind("phone", PHONE, _digits_between(9, 15), 0.8, _CALL, 0.2, needs="+"),
    Kind("account", ACCOUNT, _is_account, 0.9, r"(?i)\b(?:iban|account|konto|compte|cuenta)\b", 0.1, certain=False),
    Kind("local_phone", NATIONAL_PHONE, _any, 0.4, _CALL, certain=False, needs="-"),
    Kind("social_security", SOCIAL_SECURITY, _any, 0.4, r"(?i)\b(?:ssn|social security)\b", certain=False, needs="-"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, what ``combine`` makes of all numbers up to it.

    Appending to an array copies it, so parts are summed up alone first."""
    none = F.array().cast("array<bigint>")
    last = lambda seen: F.get(seen, F.size(seen) - 1)
    joined = lambda before, x: F.coalesce(combine(before, x), x)
    add = lambda seen, x: F.concat(seen, F.array(joined(last(seen), x)))

    def over_parts(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(PART))
        return F.transform(starts, lambda i: F.aggregate(F.slice(values, i, PART), none, add))

    def spread(parts: Column) -> Column:
        totals = F.aggregate(parts, none, lambda seen, part: add(seen, last(part)))
        return _let(totals, lambda totals: F.flatten(F.transform(parts, lambda part, k: F.transform(part, lambda x: joined(F.get(totals, k - 1), x)))))

    return _let(_let(values, over_parts), spread)


def _spans_of(index: int, kind: Kind) -> Column:
    """The valid matches in column ``found_<index>``. What lies between matches is in
    ``between_<index>``, which gives their places and the words before them."""
    found, between, ends = (F.col(f"{name}_{index}") for name in ("found", "between", "ends"))

    def span(match: Column, i: Column) -> Column:
        hint = F.right(F.get(between, i), F.lit(CONTEXT)).rlike(kind.context)
        return F.struct(
            (F.get(ends, i) - F.length(match)).alias("start"),
            F.lit(index).alias("order"),
            F.get(ends, i).alias("end"),
            F.lit(kind.name).alias("kind"),
            F.when(hint, F.lit(kind.score + kind.lift)).otherwise(F.lit(kind.score)).alias("score"),
            F.lit(kind.certain).alias("certain"),
            kind.valid(match).alias("valid"),
        )

    return F.filter(F.transform(found, span), lambda x: x["valid"])


def find_personal_data(docs: DataFrame, text_column: str = "text", min_score: float = 0.6) -> DataFrame:
    """Every row of ``docs`` (as struct ``doc``) with ``spans``, the personal data in its text.

    A span has a ``kind`` of :data:`KINDS`, ``start`` and ``end`` (exclusive, in characters),
    ``score`` and ``certain``. Kinds that are not certain need ``min_score`` and no certain
    span in their place. Spans come by start, then in the order of their kinds. A null or
    empty text has none; equal rows get equal spans.
    """
    frame, doc = set_aside(docs, text=F.coalesce(F.col(text_column), F.lit("")))
    each = list(enumerate(KINDS))
    search = lambda kind: F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
    frame = computed_once(frame, **{f"found_{i}": F.when(F.contains("text", F.lit(k.needs)), search(k)) for i, k in each})
    frame = computed_once(frame, **{f"between_{i}": F.when(F.exists(f"found_{i}", k.valid), F.split("text", k.pattern, -1)) for i, k in each}).drop("text")
    steps = lambda i: F.transform(f"found_{i}", lambda match, at: (F.length(F.get(f"between_{i}", at)) + F.length(match)).cast("long"))
    total = lambda i: F.when(F.col(f"between_{i}").isNotNull(), running(steps(i), lambda a, b: a + b))
    frame = computed_once(frame, **{f"ends_{i}": total(i) for i, _ in each})
    frame = computed_once(frame, **{f"spans_{i}": F.when(F.col(f"ends_{i}").isNotNull(), _spans_of(i, k)) for i, k in each})
    likely = F.filter(F.flatten(F.array_compact(F.array(*[F.col(f"spans_{i}") for i, _ in each]))), lambda s: s["certain"] | (s["score"] >= min_score))
    frame = computed_once(frame.drop(*[f"{name}_{i}" for name in ("found", "between", "ends") for i, _ in each]), likely=F.sort_array(likely))
    # The farthest end of certain spans up to a place, and the nearest start from there on.
    reached = running(F.transform("likely", lambda s: F.when(s["certain"], s["end"])), F.greatest)
    ahead = F.reverse(running(F.reverse(F.transform("likely", lambda s: F.when(s["certain"], s["start"]))), F.least))
    unsure = F.exists("likely", lambda s: ~s["certain"])
    frame = computed_once(frame, reached=F.when(unsure, reached), ahead=F.when(unsure, ahead))
    free = lambda s, i: ~F.coalesce((F.get("reached", i) > s["start"]) | (F.get("ahead", i) < s["end"]), F.lit(False))
    span = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score"), s["certain"].alias("certain"))
    return frame.select(doc, F.transform(F.filter("likely", lambda s, i: s["certain"] | free(s, i)), span).alias("spans"))
