"""Document quality: plain text rules, then a hashed n-gram log-likelihood ratio.

The ratio compares two multinomials over hashed words and word pairs: one of documents that labels
call good (the trusted target) and one of the whole corpus. A document's score is the mean log
ratio over its words, so length does not matter, and a fixed threshold decides every document.

Only built-in expressions are used. Word rows are generated, hashed and summed inside one compiled
stage, so that a task hands on one row per hash bucket (corpus counts) or per document (scores),
never a row per word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.config import materialize
from rentwatch.llm.columns import bind, text_or_empty, words

# Words and pairs are counted in hash buckets: a power of two, so many that at most this many words
# and pairs of the trusted documents fall into one on average, and never fewer than MIN_BUCKETS.
BUCKET_LOAD = 16
MIN_BUCKETS = 1 << 16
# Occurrences added to both sides of a ratio, so that rare words and pairs say little.
PRIOR = 3.0
# The trusted target has at most this many labelled documents with at most this many words. Both
# bounds hold at every size of the corpus, so the weight table never exceeds 4,194,304 buckets.
TARGET_DOCS, TARGET_WORDS = 20_000, 1 << 25
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Mean log ratio below which a document is rejected.
THRESHOLD = -0.1

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


# What a verdict hangs on: the byte length of the text and two unrelated 64-bit hashes. Numbers
# only, so that sums over word rows stay hash aggregates.
TEXT_KEY = ["n_bytes", "hash_a", "hash_b"]


def _text_key(text: Column) -> list[Column]:
    return [
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.xxhash64(text).alias("hash_a"),
        F.xxhash64(F.lit(1), text).alias("hash_b"),
    ]


def _shift(direction: str, value: Column, bits: Column | int) -> Column:
    return F.call_function(f"shift{direction}", value, bits if isinstance(bits, Column) else F.lit(bits))


def _packed_windows(hashes: Column, bits: Column) -> Column:
    """One long per three-word window, its mixed hash above its position, in sorted order."""

    def word(i: Column) -> Column:
        return F.coalesce(F.get(hashes, i), F.lit(0).cast("bigint"))

    def pack(first: Column, i: Column) -> Column:
        # Packing drops the top bits, so those that stay must depend on all three words alike.
        mixed = F.xxhash64(first, word(i + 1), word(i + 2))
        return _shift("left", mixed, bits).bitwiseOR(i.cast("bigint"))

    return F.sort_array(F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), pack))


def _repeat_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur at least twice, given the hashes of all words.

    Sorting brings equal windows together; the words that windows with an equal neighbour cover are
    counted once each. A window's hash keeps 64 bits less the bits of a word position, so for a text
    of 20,000 words the chance that any two different windows agree is below one in a million, and for
    one of a million words about one in 35.
    """

    def count(h: Column, bits: Column) -> Column:
        def equal(runs: Column, x: Column, k: Column) -> Column:
            return _shift("right", x.bitwiseXOR(F.get(runs, k)), bits) == 0

        def starts(runs: Column) -> Column:
            repeated = F.filter(runs, lambda x, k: equal(runs, x, k + 1) | equal(runs, x, k - 1))
            mask = _shift("left", F.lit(1).cast("bigint"), bits) - 1
            return F.transform(repeated, lambda x: x.bitwiseAND(mask).cast("int"))

        covered = F.transform(bind(_packed_windows(h, bits), starts), lambda p: F.array(p, p + 1, p + 2))
        return F.size(F.array_distinct(F.flatten(covered)))

    def width(h: Column) -> Column:
        return F.ceil(F.log2(F.size(h) + F.lit(1))).cast("int")

    return bind(hashes, lambda h: bind(width(h), lambda bits: count(h, bits)))


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _word_rows(docs: DataFrame, buckets: int, *carried: str) -> DataFrame:
    """A row per word of the array column ``words``: the buckets of the word and of its pair."""
    spread = docs.select(*carried, "words", F.posexplode("words").alias("i", "word"))
    pair = F.xxhash64("word", F.get("words", F.col("i") + 1))
    return spread.select(
        *carried,
        F.xxhash64("word").bitwiseAND(buckets - 1).alias("one"),
        pair.bitwiseAND(buckets - 1).alias("two"),
    )


def bucket_count(trusted_ngrams: int) -> int:
    """Hash buckets for a target of so many words and word pairs.

    Other words that share a bucket with one of the target blur its weight by about as many
    occurrences as the target has per bucket. The table therefore grows with the target; the size of
    the corpus does not matter.
    """
    needed = -(-trusted_ngrams // BUCKET_LOAD)
    return max(MIN_BUCKETS, 1 << max(needed - 1, 0).bit_length())


def _sample_order(column: str) -> list[Column]:
    return [F.xxhash64(column), F.col(column)]


def _in_sample_order(target: DataFrame) -> DataFrame:
    """The first ``TARGET_DOCS`` documents by seeded hash, the same ones on every run."""
    return target.select("doc_id").dropna().distinct().orderBy(*_sample_order("doc_id")).limit(TARGET_DOCS)


def ngram_weights(texts: DataFrame, target: DataFrame) -> tuple[DataFrame, int]:
    """Log ratio of target to corpus frequency for every hash bucket that occurs, and the number of buckets.

    ``texts`` has ``doc_id`` and ``text``, ``target`` the ``doc_id`` of trusted documents. Of these the
    first by seeded hash are used, ``TARGET_DOCS`` and ``TARGET_WORDS`` at most. A bucket's occurrences
    in the target are compared with those expected from the rest of the corpus, ``PRIOR`` added to both. One occurrence is left out of the corpus: that
    of the document to be scored, which would else count against every word that only it has. Weights
    are near zero where labels say little, and all zero without labels. The table has the columns
    ``bucket`` and ``weight``.
    """
    trusted = _in_sample_order(target).select(F.col("doc_id").alias("trusted"))
    is_trusted = F.col("doc_id") == F.col("trusted")
    sizes = texts.join(F.broadcast(trusted), is_trusted).select("trusted", F.size(words(F.col("text"))).alias("n"))
    so_far = F.sum("n").over(Window.orderBy(*_sample_order("trusted")))
    sizes = sizes.groupBy("trusted").agg(F.sum("n").alias("n"))
    sample = materialize(sizes.withColumn("so_far", so_far).filter(F.col("so_far") <= TARGET_WORDS))
    trusted, size = sample.select("trusted"), sample.agg(F.max("so_far")).first()[0]
    buckets = bucket_count(2 * (size or 0))
    marked = texts.join(F.broadcast(trusted), is_trusted, "left").select(
        F.col("trusted").isNotNull().cast("bigint").alias("good"), words(F.col("text")).alias("words")
    )
    counts = materialize(
        _word_rows(marked, buckets, "good")
        .select("good", F.explode(F.array("one", "two")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("raw"), F.sum("good").alias("good"))
    )
    totals = counts.agg(F.coalesce(F.sum("raw"), F.lit(1)), F.coalesce(F.sum("good"), F.lit(0))).first()
    expected = (F.col("raw") - 1) * F.lit(totals[1] / totals[0])
    return counts.select("bucket", F.log((F.col("good") + PRIOR) / (expected + PRIOR)).alias("weight")), buckets


def judge_quality(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Counts, score and verdict for every row of ``docs``.

    ``target`` lists trusted documents (``doc_id``). Returns one row per input row: ``doc_id``, the
    key of its text, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words, or too many of them inside
    repeated three-word windows), ``score`` and ``kept``. A null text counts as empty: it has no
    words, scores 0 and fails the plain rules. Repeated rows are judged one by one, other columns
    are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    text, found = F.col("text"), F.col("words")
    counted = texts.select(
        "doc_id", "text", words(text).alias("words"), F.monotonically_increasing_id().alias("row")
    ).select(
        "row",
        "words",
        "doc_id",
        *_text_key(text),
        F.size(found).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", found)).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        _duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
        _repeat_words(F.transform(found, lambda w: F.xxhash64(w))).cast("bigint").alias("n_repeat_words"),
    )
    facts = ["doc_id", *TEXT_KEY, *COUNTS]
    # A text without words still needs a row of its own.
    some = counted.withColumn("words", F.when(F.col("n_words") > 0, found).otherwise(F.array(F.lit(""))))
    weights, buckets = ngram_weights(texts, target)
    one, two = (F.broadcast(weights.toDF(c, f"weight_{c}")) for c in ("one", "two"))
    scored = (
        _word_rows(some, buckets, "row", *facts)
        .join(one, "one", "left")
        .join(two, "two", "left")
        .groupBy("row")
        .agg(
            *[F.first(c).alias(c) for c in facts],
            F.sum(F.coalesce("weight_one", F.lit(0.0)) + F.coalesce("weight_two", F.lit(0.0))).alias("total"),
        )
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    )
    return scored.select(
        *facts,
        failed.alias("base_failed"),
        F.when(F.col("n_words") > 0, F.col("total") / (F.col("n_words") * 2)).otherwise(F.lit(0.0)).alias("score"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents that labels call good and not toxic, ``TARGET_DOCS`` at most, by seeded hash."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    return _in_sample_order(good)


def drop_low_quality(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, all columns unchanged.

    The verdict depends on the text alone, so rejected texts are taken out by their identity, repeated
    rows and all. Null and empty texts are rejected, columns of any name pass through, and an empty
    table stays empty.
    """
    rejected = judge_quality(docs, target, id_col, text_col).filter(~F.col("kept")).select(TEXT_KEY).distinct()
    rows = docs.select(F.struct("*").alias("row"), *_text_key(text_or_empty(text_col)))
    return rows.join(rejected, TEXT_KEY, "left_anti").select("row.*")
