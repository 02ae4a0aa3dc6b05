"""Spelling variants: rare words tied to the frequent word that they are one edit away from.

Two words one edit apart have nearly the same letters: as binary vectors over (letter, occurrence)
their letter multisets differ in at most two places. PartEnum turns that into an equality: the places
are dealt to four parts, and for at least one choice of two parts, both words agree on both. A word
gets one signature per choice, words that share a signature are joined, and the edit distance settles
each pair. No near pair can be missed.

Letters alone would bring anagrams together, so a signature also holds one half of the word as it is
written: a single edit leaves the first or the second half untouched, and the letters are those of the
other half. Where the halves meet depends on the shorter word of a pair, so every word also signs as
the longer one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.config import stored
from rentwatch.llm.columns import text_or_empty
from rentwatch.llm.hashing import STEP, mixed

# A word is a run of Latin letters, the two arithmetic signs between them in their code block included.
LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LETTERS, MIN_COUNT = 7, 2
# A near word is the form of a word if it occurs at least so many times as often.
FORM_RATIO = 10
# Parts that the places of letter multisets are dealt to. Words one edit apart differ in two at most.
PARTS, PARTS_APART = 4, 2
# Texts counted at a time by a task.
TEXTS_AT_ONCE = 2000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """Distinct words of at least ``min_letters`` letters in all texts: ``word`` and its occurrences ``n``.

    A to Z count as a to z.
    """
    long_words = re.compile(f"{LETTERS}{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                found: Counter[str] = Counter()
                for text in pc.ascii_lower(batch.column(0).slice(start, TEXTS_AT_ONCE)).to_pylist():
                    found.update(long_words.findall(text))
                columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
                yield pa.record_batch(columns, names=["word", "n"])

    counted = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _placed(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Part and hash of the (letter, occurrence) place of every letter of equally long words."""
    letters = np.sort(letters, axis=1)
    times = np.zeros_like(letters)
    for i in range(1, letters.shape[1]):
        times[:, i] = np.where(letters[:, i] == letters[:, i - 1], times[:, i - 1] + 1, 0)
    return (letters + times) % PARTS, mixed(letters * STEP + times)


def signatures(letters: np.ndarray, shorter: int) -> np.ndarray:
    """Signatures of equally long words in pairs whose shorter word has ``shorter`` letters.

    ``letters`` has the code points of a word in each row; so has the result its signatures.
    """
    middle = shorter // 2
    ends = letters.shape[1] - shorter + middle
    signed = []
    for side, half, rest in ((0, letters[:, :middle], letters[:, middle:]), (1, letters[:, ends:], letters[:, :ends])):
        start = np.full(len(letters), 2 * shorter + side, np.uint64)
        for i in range(half.shape[1]):
            start = mixed(start * STEP + half[:, i])
        part, place = _placed(rest)
        parts = [np.where(part == p, place, 0).sum(axis=1, dtype=np.uint64) for p in range(PARTS)]
        for choice, chosen in enumerate(combinations(parts, PARTS - PARTS_APART)):
            signature = start + np.uint64(choice)
            for one in chosen:
                signature = mixed(signature * STEP + one)
            signed.append(signature)
    return np.stack(signed, axis=1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.utf8_length(batch.column("word")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            letters = np.array(part.column("word").to_pylist()).view(np.uint32).reshape(-1, size).astype(np.uint64)
            bits = np.bitwise_xor.reduce(np.uint64(1) << (_placed(letters)[1] >> np.uint64(58)), axis=1)
            for longer in (0, 1):
                signed = signatures(letters, int(size) - longer)
                rows = np.repeat(np.arange(len(part)), signed.shape[1])
                columns = [
                    *part.take(pa.array(rows)).columns,
                    pa.array(bits[rows].view(np.int64)),
                    pa.array(signed.reshape(-1).view(np.int64)),
                    pa.array(np.full(len(rows), longer, np.int32)),
                ]
                yield pa.record_batch(columns, names=["word", "n", "letters", "signature", "longer"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words of ``vocabulary`` (``word``, ``n``) that differ by one inserted, deleted or replaced letter.

    Returns both words with their counts: ``a``, ``n_a``, ``b``, ``n_b``. Every pair appears once.
    """
    columns = "word string, n bigint, letters bigint, signature bigint, longer int"
    signed = vocabulary.select("word", "n").mapInArrow(_sign, columns)
    one = signed.filter("longer = 0").select("signature", *[F.col(c).alias(f"{c}_a") for c in ("word", "n", "letters")])
    # The other word is longer by one letter, or as long and later in order.
    two = signed.select("signature", "longer", *[F.col(c).alias(f"{c}_b") for c in ("word", "n", "letters")])
    once = F.when(F.col("longer") == 1, F.length("word_b") > F.length("word_a")).otherwise(F.col("word_b") > F.col("word_a"))
    alike = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= PARTS_APART
    pairs = one.join(two, "signature").filter(once & alike & (F.levenshtein("word_a", "word_b", 1) == 1))
    return pairs.select(F.col("word_a").alias("a"), "n_a", F.col("word_b").alias("b"), "n_b").distinct()


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    form_ratio: int = FORM_RATIO,
) -> DataFrame:
    """Every word of ``docs`` with the frequent word that it is probably a misspelling of.

    Words have at least ``min_letters`` letters and ``min_count`` occurrences in all texts. Returns
    ``word``; ``form``, its near word with most occurrences (the first in code-point order of several)
    if it occurs ``form_ratio`` times as often, else null; ``root``, reached by following forms to the
    last one, or the word itself; ``n`` occurrences; ``n_near`` near words; and ``form_n``, the
    occurrences of the form. Null and empty texts have no words, repeated rows count each time, other
    columns are ignored, and an empty table gives an empty result. Letters are told apart by code
    point, so letters composed of several are not words.
    """
    words = stored(count_words(docs, text_col, min_letters).filter(F.col("n") >= min_count), "vocabulary")
    pairs = near_words(words)
    both = pairs.unionByName(pairs.toDF("b", "n_b", "a", "n_a"))
    best = F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form")))
    near = both.groupBy(F.col("a").alias("word")).agg(best.alias("best"), F.count(F.lit(1)).alias("n_near"))
    frequent = -F.col("best.less") >= F.col("n") * form_ratio
    judged = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling_forms",
    )
    # Every form occurs more often than the word by the same factor, which bounds the way to the root.
    # Each pass joins ways end to end, so they double.
    most = judged.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, form_ratio)))
    ways = judged.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return judged.join(ways, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
