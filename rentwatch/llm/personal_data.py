"""Personal data in texts: patterns propose, checksums confirm, nearby words decide the rest.

E-mail addresses, IP addresses, card numbers and international phone numbers are plain from their
form and checksum. Other identifiers look like any other number. Such a candidate starts from a low
score that a checksum and telling words beside it raise, and words that speak of something else lower.

Everything is built from Spark's own expressions and runs in the stage that reads the texts. Patterns
never try a run of characters again from its middle, so their time grows with the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import bind, text_or_empty

# Characters beside a candidate that are searched for telling words.
CONTEXT_CHARS = 40
# Score from which a candidate counts, and what telling and contrary words beside it add and take.
CONFIRMED, FOR, AGAINST = 0.6, 0.4, 0.3
CONTRARY_WORDS = "order|invoice|ticket|version|isbn|serial|tracking|part no"
# Values of a running total that are summed at a time.
BLOCK = 256


def luhn(number: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    digits = F.split(F.reverse(number), "")
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda total, x: total + x) % 10 == 0


def mod_97(number: Column) -> Column:
    """Whether an account number (country, two check digits, account) leaves 1 when divided by 97."""
    turned = F.concat(F.substring(number, F.lit(5), F.length(number)), F.substring(number, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        letter = F.ascii(sign) >= 65
        return (rest * F.when(letter, 100).otherwise(10) + F.ascii(sign) - F.when(letter, 55).otherwise(48)) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


class Kind(NamedTuple):
    """A kind of personal data.

    ``gate`` is a cheap pattern that every text with a candidate has. ``signs`` are the characters
    that ``check`` gets of a candidate. A kind with a score below ``CONFIRMED`` needs one of ``words``.
    """

    name: str
    gate: str
    pattern: str
    signs: str
    check: Callable[[Column], Column]
    score: float = 1.0
    words: str = ""


def _digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda number: F.length(number).between(least, most)


def _ip_parts(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4) & F.forall(
        F.split(address, r"\."), lambda part: F.right(part, F.lit(9)).cast("int") <= 255
    )


# Plain from their form. A run of characters is only entered at its start, or where the match before ended.
PLAIN_KINDS = [
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "",
        lambda address: F.lit(True),
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[^0-9.]", _ip_parts),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9]){15}",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        r"[^0-9]",
        lambda number: _digits(16, 19)(number) & luhn(number),
    ),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", r"[^0-9]", _digits(8, 15)),
]
# Recognised by a checksum or by the words beside them.
JUDGED_KINDS = [
    Kind(
        "iban",
        r"[A-Z]{2}[0-9]{2}[ A-Z0-9]{11}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
        r"[^A-Z0-9]",
        mod_97,
        0.8,
        "iban|account|konto|compte|cuenta|bank",
    ),
    Kind(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12}",
        r"(?<![0-9.+-])[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        r"[^0-9]",
        luhn,
        0.4,
        "card|visa|amex|karte|carte|tarjeta",
    ),
    Kind(
        "social_security",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"[^0-9]",
        _digits(9, 9),
        0.3,
        "ssn|social security",
    ),
    Kind(
        "local_phone",
        r"[0-9][ .)-]+[0-9]{2}",
        r"(?<![A-Za-z0-9+.-])\(?[0-9]{2,5}\)?(?:[ .-]{1,2}[0-9]{2,5}){1,4}+(?![A-Za-z0-9])",
        r"[^0-9]",
        _digits(7, 12),
        0.3,
        "phone|tel|call|fax|mobile|telefon|téléphone|teléfono",
    ),
]


def _totals_before(values: Column) -> Column:
    """The sum of all values before each one, in time that hardly grows faster than their number."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def sums(part: Column) -> Column:
        return F.transform(part, lambda _, i: total(F.slice(part, F.lit(1), i)))

    starts = F.filter(F.sequence(F.lit(1), F.size(values) + 1, F.lit(BLOCK)), lambda at: at <= F.size(values))
    blocks = F.transform(starts, lambda at: F.slice(values, at, F.lit(BLOCK)))
    return bind(
        blocks,
        lambda blocks: bind(
            sums(F.transform(blocks, total)),
            lambda before: F.flatten(
                F.transform(blocks, lambda block, k: F.transform(sums(block), lambda s: s + F.get(before, k)))
            ),
        ),
    )


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of a kind in order: ``kind``, ``start``, ``end`` (code points) and ``score``."""

    def place(matches: Column, gaps: Column) -> Column:
        sizes = F.transform(matches, lambda m, i: F.length(m) + F.length(F.get(gaps, i)))

        def span(before: Column) -> Column:
            def one(m: Column, i: Column) -> Column:
                start = F.get(before, i) + F.length(F.get(gaps, i))
                return F.struct(
                    F.lit(kind.name).alias("kind"),
                    start.alias("start"),
                    (start + F.length(m)).alias("end"),
                    score(F.get(gaps, i), F.get(gaps, i + 1)).alias("score"),
                    (F.regexp_replace(m, kind.signs, "") if kind.signs else m).alias("value"),
                )

            return F.transform(matches, one)

        return bind(_totals_before(sizes), span)

    def score(left: Column, right: Column) -> Column:
        if not kind.words:
            return F.lit(kind.score)
        beside = F.concat_ws(" ", F.right(left, F.lit(CONTEXT_CHARS)), F.left(right, F.lit(CONTEXT_CHARS)))
        telling = F.when(beside.rlike(rf"(?iu)(?<!\pL)(?:{kind.words})"), FOR).otherwise(0.0)
        return F.lit(kind.score) + telling - F.when(beside.rlike(rf"(?iu)(?<!\pL)(?:{CONTRARY_WORDS})"), AGAINST).otherwise(0.0)

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    placed = bind(matches, lambda m: bind(F.split(text, kind.pattern, -1), lambda gaps: place(m, gaps)))
    right_ones = F.filter(placed, lambda s: (s["score"] >= CONFIRMED) & kind.check(s["value"]))
    slim = F.transform(right_ones, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "score")]))
    return F.when(text.rlike(kind.gate), slim).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text of ``docs``.

    Returns one row per input row: ``doc_id``; ``plain``, the e-mail addresses, IP addresses, card and
    phone numbers that their form gives away; and ``judged``, other identifiers that a checksum or the
    words beside them confirm and that no plain span overlaps. Both are arrays of ``kind``, ``start``,
    ``end`` (code points, end exclusive) and ``score``, by kind and then by start. Null and empty texts
    have no spans, repeated rows are searched one by one, other columns are ignored, and an empty table
    gives an empty result.
    """
    text = F.col("text")
    found = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")).select(
        "doc_id",
        F.concat(*[_spans(text, kind) for kind in PLAIN_KINDS]).alias("plain"),
        F.concat(*[_spans(text, kind) for kind in JUDGED_KINDS]).alias("judged"),
    )

    def apart(span: Column) -> Column:
        return ~F.exists("plain", lambda p: (p["start"] < span["end"]) & (span["start"] < p["end"]))

    return found.withColumn("judged", F.filter("judged", apart))


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
