"""Personal data and credentials in texts, found and masked with SQL functions alone.

Patterns propose spans, checksums confirm those that have one (Luhn for card
numbers, mod-97 for IBANs), and words near a span adjust its score. Emails, IP
addresses, cards and phone numbers of the right form always count; IBANs and
credentials count from LEAST_SCORE.

Every pattern takes its runs possessively and starts them at their first
character, and places are running sums of lengths, so long runs, very long texts
and many spans cost time in about the measure of their length, and no stack. A
null text has no spans. Spans of different kinds may overlap; masking merges
them under the first one's name.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_ip(found: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return found.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(found: Column) -> Column:
    return F.length(_digits(found)).between(12, 19) & F.call_function("luhn_check", _digits(found))


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def _is_iban(found: Column) -> Column:
    """Letters count as 10 to 35, the first four characters move to the end, and the number leaves 1 by 97."""
    compact = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    left = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda rest, c: F.when(c == "", rest)
        .when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )
    return F.length(compact).between(15, 34) & (left == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of span: a cheap sign that a text may hold one, its pattern, its test, and how context scores it."""

    name: str
    sign: str
    pattern: str
    test: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True


#: In the order in which spans that begin together are listed.
KINDS = (
    Kind(
        "email", "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True), 0.9, "mail|contact|write",
    ),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, 0.7, "ip|host|server|address"),
    Kind("card", "", r"[0-9](?:[\x20-]?+[0-9])++", _is_card, 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 0.7, "tel|phone|call|mobile|fax"),
    Kind(
        "iban", "",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban, 0.8, "iban|account|konto|compte|cuenta", always=False,
    ),
    Kind(
        "secret", "",
        r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+",
        lambda found: F.lit(True), 0.2, "password|passwd|token|secret|api.?key", always=False,
    ),
)

#: Added to a span's score if a context word of its kind stands close before it.
CONTEXT_BONUS = 0.4

#: Characters before a span in which context words are looked for.
CONTEXT_REACH = 24

#: Score from which a span counts whose kind does not always.
LEAST_SCORE = 0.5


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """The result for a value that is computed once, however often the result names it."""
    return F.element_at(F.transform(F.array(value), result), 1)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it; every round doubles how far back that reaches."""

    def reach(done: Column, distance: Column) -> Column:
        def with_earlier(value: Column, i: Column) -> Column:
            return F.when(i < distance, value).otherwise(combine(value, F.get(done, i - distance)))

        return F.transform(done, with_earlier)

    distances = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda d: d < F.size(values))
    return F.aggregate(distances, values, reach)


def _place(kind: Kind, rows: Column) -> Column:
    """Spans of one kind from its matches, each with the `gap` before it and its `end`."""

    def place(row: Column, i: Column) -> Column:
        # context comes from the gap and the match before it, never from the whole text
        near = F.concat(F.when(i > 0, F.get(rows, i - 1)["found"]).otherwise(F.lit("")), row["gap"])
        context = F.lower(F.right(near, F.lit(CONTEXT_REACH))).rlike(kind.context)
        score = kind.score + F.when(context, CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(
            (row["end"] - F.length(row["found"])).alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            row["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            F.least(score, F.lit(1.0)).alias("score"),
        )
        return F.when(kind.test(row["found"]) & (F.lit(kind.always) | (score >= LEAST_SCORE)), span)

    return F.array_compact(F.transform(rows, place))


def _spans(text: Column, kind: Kind) -> Column:
    """Spans of one kind: start and end (code points, end exclusive), order, kind and score."""
    gaps = F.split(text, kind.pattern, -1)
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        gaps,  # one more than matches
        lambda found, gap: F.struct(found.alias("found"), gap.alias("gap")),
    )

    def with_ends(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["found"]))
        return F.zip_with(
            pairs,
            _let(lengths, lambda own: _running(own, operator.add)),
            lambda p, end: F.struct(p["found"].alias("found"), p["gap"].alias("gap"), end.alias("end")),
        )

    found = _let(F.filter(pairs, lambda p: p["found"].isNotNull()), with_ends)
    likely = F.contains(text, F.lit(kind.sign)) if kind.sign else F.lit(True)
    if kind.name != "email":
        likely = likely & text.rlike("[0-9]")
    return F.when(likely, _let(found, lambda rows: _place(kind, rows))).otherwise(F.array())


def _all_spans(text: Column) -> Column:
    known = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(known, kind) for kind in KINDS)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with `spans`, in the order of their start; repeated documents each have theirs."""
    return docs.withColumn("spans", _all_spans(F.col("text")))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


# ------------------------------------------------------------------ masking
#: Code points of the pieces that a text is cut into, so that none of its places is far from a start.
_PIECE = 4096


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    """The text from start to end, put together from its pieces."""
    first, last = F.floor(start / _PIECE).cast("int"), F.floor(end / _PIECE).cast("int")
    opening = F.substr(F.get(pieces, first), start % _PIECE + 1)
    closing = F.coalesce(F.substr(F.get(pieces, last), F.lit(1), end % _PIECE), F.lit(""))
    between = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    return (
        F.when(start >= end, F.lit(""))
        .when(first == last, F.substr(F.get(pieces, first), start % _PIECE + 1, end - start))
        .otherwise(F.concat(opening, between, closing))
    )


def _masked(text: Column, spans: Column) -> Column:
    """The text with its spans replaced; one that begins inside an earlier one belongs to that."""

    def replace(known: Column) -> Column:
        pieces, ends = known["pieces"], known["ends"]

        def part(span: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(ends, i - 1)).otherwise(F.lit(0))
            mask = F.concat(_cut(pieces, done, span["start"]), F.lit("<"), span["kind"], F.lit(">"))
            return F.when(span["start"] >= done, mask).otherwise(F.lit(""))

        rest = _cut(pieces, F.element_at(ends, -1), known["size"])
        return F.concat(F.array_join(F.transform(spans, part), ""), rest)

    ends = _let(F.transform(spans, lambda s: s["end"]), lambda own: _running(own, F.greatest))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    return _let(F.struct(pieces.alias("pieces"), ends.alias("ends"), F.length(text).alias("size")), replace)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents, with each span of their texts replaced by its kind in angle brackets."""
    text = F.col("text")
    masked = _let(_all_spans(text), lambda spans: F.when(F.size(spans) > 0, _masked(text, spans)).otherwise(text))
    return docs.withColumn("text", masked)
