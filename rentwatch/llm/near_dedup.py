"""Near-duplicate documents by BagMinHash signatures of word shingles.

A document is the multiset of its five-word shingles. Every shingle owns Poisson processes, one per
range of its count (0-1, 1-2, 2-4, 4-8, ...), whose points fall on the places of the signature. A
document sees the points up to its own count, and the earliest point at each place is its signature
there. Two signatures agree at a place with a probability equal to the weighted Jaccard similarity.
Points are generated in order of time and only until every place has one, so the work does not grow
with shingles times places.

Signatures are cut into bands, and documents that share a band are compared by the exact overlap of
their multisets:

1. Every document of a shared band is compared with the band's first document, the one that shares
   most bands with others.
2. Documents similar to the first one are connected through it, others mostly through the first one
   of another band. Bands whose documents are still unconnected may hold more links. Two texts can
   only be similar if they share one of their rarest shingles (the part of each text that may differ,
   counted from the rarest), so unconnected documents that do so are compared, unless the place of
   that shingle, the parities of their shingles or a sketch of the signatures rule them out. A passage
   that thousands of otherwise different texts quote is not rare, and does not bring them together.

So a large group of near copies costs one comparison per document and band, no pair of different
texts is left out, and equal texts are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.config import stored
from rentwatch.llm.columns import text_or_empty, words
from rentwatch.llm.components import connected_components
from rentwatch.llm.hashing import STEP, mixed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair shares none of 40 bands of 7 places with a chance below 1 in 10,000.
BANDS, PLACES = 40, 7
# Three bits of every place make a sketch. Of the places where signatures differ, 7 in 8 show: 49 of 280
# at similarity 0.8, and more than 74 with a chance of about 1 in 10,000.
SKETCH_BITS, SKETCH_LONGS, MOST_DIFFERENT = 3, 5, 74
# Shingles are dealt to 1,024 buckets, and a bit of each says whether a text has an odd number there.
PARITY_BITS = 10
PARITY_LONGS = (1 << PARITY_BITS) // 64

_TWO = np.uint64(0xBF58476D1CE4E5B9)


def _shingles(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every shingle of a batch of word-hash lists.

    A text shorter than a shingle is one shingle of all its words.
    """
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - np.repeat(starts[:-1], sizes)
    size = np.repeat(sizes, sizes)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        following = np.zeros(len(hashes), np.uint64)
        following[: len(hashes) - k] = hashes[k:]
        following[place + k >= size] = 0
        rolled = mixed(rolled * STEP + following)
    whole = place <= np.maximum(size - SHINGLE_WORDS, 0)
    return owner[whole], rolled[whole]


def _counted(owner: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per document with their counts; 40 bits of the hash tell them apart."""
    key = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (shingle >> np.uint64(24)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(key)))
    return (key[first] >> np.uint64(40)).astype(np.int64), key[first] & np.uint64((1 << 40) - 1), counts


def bag_signatures(hashes: np.ndarray, starts: np.ndarray, places: int = BANDS * PLACES) -> np.ndarray:
    """BagMinHash signatures (documents x places) of a batch of word-hash lists.

    Entries are arrival times, which are equal only for the same point. Documents without words
    have infinite entries.
    """
    doc, shingle, count = _counted(*_shingles(hashes, starts))
    n_docs = len(starts) - 1
    weight = np.bincount(doc, count, n_docs)
    signature = np.full((n_docs, places), np.inf)
    flat = signature.reshape(-1)
    # One process per shingle and range of counts (low, high] that its count reaches into.
    parts, low, high = [], 0, 1
    while (reached := count > low).any():
        seed = mixed(shingle[reached] * STEP + np.uint64(low))
        parts.append((doc[reached], seed, count[reached], np.full(reached.sum(), low), np.full(reached.sum(), high)))
        low, high = high, high * 2
    if not parts:
        return signature
    doc, state, count, low, high = (np.concatenate(x) for x in zip(*parts, strict=True))
    width = (high - low).astype(float)
    time, place, seen = np.zeros(len(doc)), np.zeros(len(doc), np.int64), np.zeros(len(doc), bool)

    def draw(i: np.ndarray) -> None:
        """The next point of processes ``i``: its time, its place, and whether the count reaches it."""
        state[i] = mixed(state[i] + STEP)
        time[i] -= np.log(((state[i] >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (places * width[i])
        drawn = mixed(state[i] ^ _TWO)
        place[i] = doc[i] * places + (drawn & np.uint64(0xFFFFFFFF)).astype(np.int64) % places
        seen[i] = low[i] + (drawn >> np.uint64(40)).astype(float) * 2.0**-24 * width[i] < count[i]

    draw(np.arange(len(doc)))
    until, unfinished = (np.log(places) + 3) / np.maximum(weight, 1), weight > 0
    while unfinished.any():
        due = np.flatnonzero(unfinished[doc] & (time <= until[doc]))
        while len(due):
            hit = due[seen[due]]
            np.minimum.at(flat, place[hit], time[hit])
            draw(due)
            due = due[time[due] <= until[doc[due]]]
        unfinished &= np.isinf(signature).any(axis=1)
        until[unfinished] *= 1.5
    return signature


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band."""
    values = signature.view(np.uint64).reshape(len(signature), BANDS, PLACES)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
    for place in range(PLACES):
        key = mixed(key * STEP + values[:, :, place])
    return key.view(np.int64)


def _sketches(signature: np.ndarray) -> np.ndarray:
    """Some bits of every place of every signature, packed into longs: all first bits, all second ones, and so on."""
    places = mixed(signature.view(np.uint64))
    packed = np.zeros((len(places), SKETCH_BITS, SKETCH_LONGS * 8), np.uint8)
    for bit in range(SKETCH_BITS):
        one = ((places >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)
        packed[:, bit, : -(-one.shape[1] // 8)] = np.packbits(one, axis=1)
    return packed.reshape(len(places), -1).view(np.int64)


def _parities(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One bit per document and bucket of shingles: whether the document has an odd number of them.

    Two documents differ by at least one shingle at each bucket where their bits do.
    """
    doc, shingle = _shingles(hashes, starts)
    bucket = (doc << PARITY_BITS) + (shingle >> np.uint64(64 - PARITY_BITS)).astype(np.int64)
    odd = np.bincount(bucket, minlength=(len(starts) - 1) << PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, 1 << PARITY_BITS), axis=1).view(np.int64)


def _buckets_apart(one: str, two: str) -> Column:
    """Buckets at which the parities of two documents differ."""
    differing = (F.get(one, F.lit(i)).bitwiseXOR(F.get(two, F.lit(i))) for i in range(PARITY_LONGS))
    return sum((F.bit_count(x) for x in differing), F.lit(0))


def _places_apart(one: str, two: str) -> Column:
    """Places at which two sketches differ."""

    def differing(at: int) -> Column:
        bits = range(at, SKETCH_BITS * SKETCH_LONGS, SKETCH_LONGS)
        return reduce(Column.bitwiseOR, (F.get(one, F.lit(i)).bitwiseXOR(F.get(two, F.lit(i))) for i in bits))

    return sum((F.bit_count(differing(at)) for at in range(SKETCH_LONGS)), F.lit(0))


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once; later joins know its size."""
    return stored(df, "near_duplicates")


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    starts = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy()[starts[0] : starts[-1]].view(np.uint64)
    return values, starts - starts[0]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in range(0, len(batch), 1000):
            part = batch.slice(piece, 1000)
            hashes = _lists(part.column("hashes"))
            signature = bag_signatures(*hashes)
            columns = [part.column("node")]
            for values in (_band_keys(signature), _sketches(signature), _parities(*hashes)):
                offsets = pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32))
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1))))
            yield pa.record_batch(columns, names=["node", "bands", "sketch", "parity"])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in range(0, len(batch), 1000):
            part = batch.slice(piece, 1000)
            (pair_a, a, n), (pair_b, b, m) = (_counted(*_shingles(*_lists(part.column(side)))) for side in ("left", "right"))
            keys = [(pair.astype(np.uint64) << np.uint64(40)) | bag for pair, bag in ((pair_a, a), (pair_b, b))]
            _, at_a, at_b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            shared = np.bincount(pair_a[at_a], np.minimum(n[at_a], m[at_b]), len(part))
            either = np.bincount(pair_a, n, len(part)) + np.bincount(pair_b, m, len(part)) - shared
            columns = [part.column("a"), part.column("b"), pa.array(shared / np.maximum(either, 1))]
            yield pa.record_batch(columns, names=["a", "b", "similarity"])


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def compare_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Weighted Jaccard similarity of the shingles of ``pairs`` (``a``, ``b``) of nodes of ``texts``."""
    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")
    both = pairs.join(left, "a").join(right, "b")
    hashed = both.select("a", "b", _word_hashes(F.col("left")).alias("left"), _word_hashes(F.col("right")).alias("right"))
    return hashed.mapInArrow(_overlap, "a bigint, b bigint, similarity double")


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in range(0, len(batch), 1000):
            part = batch.slice(piece, 1000)
            doc, shingle, count = _counted(*_shingles(*_lists(part.column("hashes"))))
            columns = [part.column("node").take(pa.array(doc)), pa.array(shingle.view(np.int64)), pa.array(count)]
            yield pa.record_batch(columns, names=["node", "shingle", "times"])


def _pairs_of_rare_shingles(unsettled: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of different classes that can be similar, from ``unsettled`` texts.

    ``unsettled`` has ``node``, ``component``, ``sketch`` and ``parity``.

    In one common order of all shingles, two texts of the given similarity share a shingle among the
    first of each text, up to the first that exceeds the part of the text that may differ. Rare
    shingles come first in that order, so few texts meet at each. All that two texts share lies at
    or after the first shingle that they share, so a pair is left out where too little is left of
    either text.
    """
    hashed = texts.join(unsettled.select("node"), "node").select("node", _word_hashes(F.col("text")).alias("hashes"))
    shingles = _kept(hashed.mapInArrow(_count_shingles, "node bigint, shingle bigint, times bigint"))
    # Shingles of one text only are the rarest of all and need no row here.
    common = _kept(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_texts")).filter("n_texts > 1"))
    ordered = Window.partitionBy("node").orderBy(F.coalesce("n_texts", F.lit(1)), "shingle")
    first = (
        shingles.join(common, "shingle", "left")
        .withColumn("until", F.sum("times").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total", F.sum("times").over(Window.partitionBy("node")))
        .filter((F.col("until") - F.col("times") <= F.col("total") * (1 - similarity) + 1e-6) & (F.col("n_texts") > 1))
    )
    rest = (F.col("total") - F.col("until") + F.col("times")).alias("rest")
    first = _kept(first.select("node", "shingle", "total", rest).join(unsettled, "node"))
    # Of two classes that meet at a shingle, one is not the largest there: pairs start from that one.
    sizes = first.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("classes")
    )
    starts = _kept(first.join(largest.filter("classes > 1"), "shingle").filter("component != largest").drop("classes", "largest"))
    one, two = starts.alias("one"), first.alias("two")
    both = F.col("one.total") + F.col("two.total")
    pairs = one.join(
        two,
        (F.col("one.shingle") == F.col("two.shingle"))
        & (F.col("one.component") != F.col("two.component"))
        & (F.least("one.total", "two.total") >= F.greatest("one.total", "two.total") * similarity - 1e-6)
        & (F.least("one.rest", "two.rest") >= both * (similarity / (1 + similarity)) - 1e-6)
        & (_buckets_apart("one.parity", "two.parity") <= both * ((1 - similarity) / (1 + similarity)) + 1e-6)
        & (_places_apart("one.sketch", "two.sketch") <= MOST_DIFFERENT),
    )
    return pairs.select(F.least("one.node", "two.node").alias("a"), F.greatest("one.node", "two.node").alias("b")).distinct()


def near_duplicate_classes(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of similar texts: ``node`` and ``component`` for every node with a similar other one.

    ``texts`` has ``node`` (64-bit integer, equal for equal texts) and ``text``. Two texts are
    linked at a similarity of at least ``similarity``; a class is everything that links connect.
    """
    some = texts.filter(F.length(F.trim("text")) > 0)
    signed = some.select("node", _word_hashes(F.col("text")).alias("hashes")).filter(F.size("hashes") > 0)
    signed = _kept(
        signed.mapInArrow(_sign, "node bigint, bands array<bigint>, sketch array<bigint>, parity array<bigint>")
        .groupBy("node")
        .agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), F.first("parity").alias("parity"))
    )
    members = signed.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Only members of shared bands go on. The text that others were copied from meets more of them
    # than they meet each other, so the document with most companions leads its band.
    grouped = _kept(members.join(shared, "band"))
    company = grouped.groupBy("node").agg(F.sum("n").alias("company"))
    lead = grouped.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node"))["node"].alias("first"))
    grouped = _kept(grouped.join(lead, "band"))
    stars = grouped.filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    # The texts to compare are sorted out once, by the same join at every size; all later joins read these.
    involved = grouped.select("node").distinct().hint("merge")
    one_each = _kept(some.join(involved, "node", "left_semi").dropDuplicates(["node"]).select("node", "text"))
    near = _kept(compare_pairs(stars, one_each))
    links = near.filter(F.col("similarity") >= similarity).select("a", "b")

    # Bands whose documents are not yet of one class may hold more links.
    classes = _kept(connected_components(links))
    placed = (
        grouped.filter("n > 2 and node != first")
        .join(classes, "node", "left")
        .select("band", "node", F.coalesce("component", "node").alias("component"))
    )
    spans = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    unsettled = placed.join(spans.filter("low != high").select("band"), "band").select("node", "component").distinct()
    unsettled = _kept(unsettled.join(signed.select("node", "sketch", "parity"), "node"))
    open_pairs = _pairs_of_rare_shingles(unsettled, one_each, similarity)
    more = _kept(compare_pairs(open_pairs, one_each).filter(F.col("similarity") >= similarity).select("a", "b"))
    return connected_components(links.unionByName(more)) if more.limit(1).count() else classes


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its class of near duplicates.

    Returns one row per input row: ``doc_id``, ``node`` (64-bit hash of its text), ``class_id`` (the
    largest identifier in its class, which is the document that stays), ``class_size`` (rows) and
    ``kept``. Documents without a similar other one are classes of their own. A null text counts as
    empty, and texts without words are similar only to equal ones. Rows that repeat identifier and
    text are the same document. Identifiers that are null stay only where a class has no other. An
    empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    texts = docs.select(F.xxhash64(text).alias("node"), text.alias("text"))
    classes = near_duplicate_classes(texts)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("node"))
    placed = _kept(
        rows.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    best = F.max(F.struct(F.col("doc_id").alias("class_id"), F.col("node").alias("kept_node")))
    sizes = placed.groupBy("component").agg(best.alias("best"), F.count(F.lit(1)).alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("node") == F.col("kept_node"))
    return (
        placed.join(sizes.select("component", "best.*", "class_size"), "component")
        .withColumn("kept", kept)
        .select("doc_id", "node", "class_id", "class_size", "kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each class of near duplicates, all columns unchanged.

    The document that stays is the one :func:`near_duplicates` names, which also says how null and empty
    texts, missing identifiers and repeated rows count. Rows that repeat the identifier and text of a
    document that stays all stay. Columns of any name pass through, and an empty table stays empty.
    """
    judged = near_duplicates(docs, id_col, text_col)
    gone = judged.filter(~F.col("kept")).select(F.col("doc_id").alias("gone_id"), F.col("node").alias("gone_node"))
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_or_empty(text_col)).alias("node")
    )
    same = (F.col("node") == F.col("gone_node")) & F.col("doc_id").eqNullSafe(F.col("gone_id"))
    return rows.join(gone.distinct().hint("merge"), same, "left_anti").select("row.*")
