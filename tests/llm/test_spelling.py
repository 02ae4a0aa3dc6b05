"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from rentwatch.llm.spelling import count_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :])


def expected(texts: list[str | None]) -> dict:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    letters = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for t in texts for c in f"{t or ''} ")
    counts = {w: n for w, n in Counter(letters.translate(lower).split()).items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(((-counts[x], x) for x in near[w]), default=(0, None)) for w in counts}
    form = {w: x if x and -n >= 10 * counts[w] else None for w, (n, x) in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(3)
    texts = [None, "", "×÷×÷×÷×× ×÷×÷×÷×× Éclairage éclairage éclairage Éclairage 𝄞abcdefg𝄞 abcdefg"]
    # Made-up words of few letters, so that many are near each other or share all their letters.
    words = ["".join(rng.choice("abé") for _ in range(rng.choice([6, 7, 8, 9]))) for _ in range(700)]
    for _ in range(40):
        texts.append(" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=200)))
    # A chain of ever rarer spellings, which lead to the same root.
    texts += ["kitchens " * 4000, "kitchen " * 300, "kitchan " * 20, "kitshan " * 2] * 1
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(5)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert found == expected(texts)
    assert found["kitshan"][1] == "kitchens"


def test_each_near_pair_appears_once(spark):
    words = ["letters", "lettters", "letter", "fetters", "fettlers", "settler", "lettersx", "xletters"]
    pairs = near_words(spark.createDataFrame([(w, 5) for w in words], "word string, n bigint")).collect()
    expected_pairs = {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}
    assert len(pairs) == len(expected_pairs) and {frozenset((p.a, p.b)) for p in pairs} == expected_pairs


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert count_words(docs).count() == 0 and spelling_variants(docs).collect() == []
