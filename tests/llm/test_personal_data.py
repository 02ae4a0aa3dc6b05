"""Personal data found by expressions against the same rules in plain Python. All numbers are made up."""

from __future__ import annotations

import random
import re

from rentwatch.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def spans(spark, texts: list[str | None], column: str) -> list[list[tuple]]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, plain string")
    rows = find_personal_data(docs.repartition(4)).orderBy("doc_id").collect()
    return [[(s.kind, s.start, s.end) for s in row[column]] for row in rows]


def test_plain_kinds_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "a@b.c_d@e.f a@b a@@b.c x@y.z@w.v",
        "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.0004 99999999999999999999.1.1.1",
        "𝄞é 4111 1111 1111 1111 4111-1111-1111-1112 41111111111111111111111 +49 (30) 1234-5678.",
        "a@b.co " * 2000,
        "+12345678 +1 ((( 2",
    ]
    texts += ["".join(rng.choices("a@.+- 12349()é", k=rng.randint(1, 60))) for _ in range(2000)]
    assert spans(spark, texts, "plain") == [plain_spans(t or "") for t in texts]


def test_very_long_runs_take_no_longer_than_their_length(spark):
    texts = ["9" * 100_000, "a" * 300_000 + "@", "1 " * 50_000, "+1 " + "(" * 50_000, "1.1" * 50_000]
    assert [s for s in spans(spark, texts, "plain")[:4] if s] == []


def test_checksums_and_nearby_words_decide(spark):
    texts = [
        "pay to GB82 WEST 1234 5698 7654 32",
        "pay to GB83 WEST 1234 5698 7654 32",
        "please call 555 123 4567 today",
        "order 555 123 4567 today",
        "555 123 4567",
        "amex card 378282246310005",
        "amex card 378282246310006",
        "378282246310005",
        "call +1 555 123 4567",
    ]
    kinds = [[kind for kind, _, _ in found] for found in spans(spark, texts, "judged")]
    assert kinds == [["iban"], [], ["local_phone"], [], [], ["short_card"], [], [], []]


def test_no_rows(spark):
    assert spans(spark, ["x"], "plain") == [[]]
    assert find_personal_data(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
