"""A trie of conversations: which ones begin alike, and what sharing their beginnings would save.

A node is a distinct beginning of conversations, known by a digest that grows from turn to turn, so
no text is compared with another. Values of a node that cover all nodes below it are summed by
centroid decomposition of the forest of parent edges. Every piece of the forest is split at its
centroid; what lies at and below the centroid is summed and added to the nodes on the way from there
to the top of the piece. Both sides then go on as pieces of their own, at most half as heavy, so the
number of rounds grows with the logarithm of the table, however deep or wide the trie is. Pieces of
few nodes are summed from the bottom up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.config import stored
from rentwatch.llm.columns import text_or_empty, words

# Pieces of at most so many nodes are summed from the bottom up.
PIECE_NODES = 2000
# Conversation numbers that are joined into one text before they are hashed in order.
IDS_AT_ONCE = 4096

SUMS = ["n_leaves", "saved_tokens"]


def _node(depth: Column, one: Column, two: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", depth, one, two)))


def _root() -> Column:
    return _node(F.lit(0), F.lit(0), F.lit(0))


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and beginning of it, the empty one included.

    Returns ``conv_id``, ``depth`` (turns), ``node`` and ``parent`` (digests of this beginning and of the
    one without its last turn), ``n_words`` of the last turn, and ``after``, the turns that follow.
    """
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = [F.col("depth"), F.col("role"), F.col("text")]
    hashes = {"one": F.xxhash64(*said), "two": F.xxhash64(F.lit(2), *said)}
    rows = (
        turns.filter("conv_id is not null")
        .select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
        .withColumn("depth", F.row_number().over(ordered).cast("bigint"))
        .select("conv_id", "depth", F.size(words(F.col("text"))).alias("n_words"), *[h.alias(c) for c, h in hashes.items()])
    )
    so_far = conversation.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    number = {c: F.col(c).cast("decimal(38,0)") for c in hashes}
    summed = rows.select(
        "*", *[F.sum(n).over(so_far).alias(f"sum_{c}") for c, n in number.items()], F.max("depth").over(conversation).alias("size")
    )
    before = [F.col(f"sum_{c}") - n for c, n in number.items()]
    parent = F.when(F.col("depth") == 1, _root()).otherwise(_node(F.col("depth") - 1, *before))
    columns = ["conv_id", "depth", "node", "parent", "n_words", "after"]
    begun = summed.select(
        "conv_id",
        "depth",
        _node(F.col("depth"), F.col("sum_one"), F.col("sum_two")).alias("node"),
        parent.alias("parent"),
        "n_words",
        (F.col("size") - F.col("depth")).alias("after"),
    )
    sizes = begun.filter("depth = 1").select("conv_id", (F.col("after") + 1).alias("after"))
    everyone = conversations.select("conv_id").filter("conv_id is not null").distinct()
    empty = everyone.join(sizes, "conv_id", "left").select(
        "conv_id",
        F.lit(0).cast("bigint").alias("depth"),
        _root().alias("node"),
        F.lit(None).cast("binary").alias("parent"),
        F.lit(0).alias("n_words"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
    )
    return begun.select(columns).unionByName(empty)


def _sum_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over all nodes below each one; rows come piece by piece, the deepest first."""
    piece, below = None, defaultdict(lambda: [0, 0])
    for batch in batches:
        summed = []
        for row in batch.to_pylist():
            if row["piece"] != piece:
                piece = row["piece"]
                below.clear()
            ours = [row[c] + b for c, b in zip(SUMS, below.pop(row["node"], (0, 0)), strict=True)]
            above = below[row["parent"]]
            above[0] += ours[0]
            above[1] += ours[1]
            summed.append(ours)
        columns = [batch.column("node"), *[pa.array([s[i] for s in summed], pa.int64()) for i in range(len(SUMS))]]
        yield pa.record_batch(columns, names=["node", *SUMS])


def roll_up(nodes: DataFrame, begun: DataFrame, piece_nodes: int = PIECE_NODES) -> DataFrame:
    """The columns ``SUMS`` of ``nodes``, each summed over a node and all below it.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``conv_id`` (a conversation that begins so) and
    ``weight``, the rows of ``begun`` at and below the node. That weight decides where a piece is split.
    A piece is named by its top node, and the whole trie is the first one.
    """
    going = nodes.withColumn("piece", _root())
    small, added = [], []
    while True:
        pieces = going.groupBy("piece").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("whole"))
        large = stored(pieces.filter(F.col("n") > piece_nodes), "trie_pieces")
        small.append(going.join(large, "piece", "left_anti"))
        if not large.limit(1).count():
            break
        # The nodes that hold more than half of a piece form a path; its last one is the centroid.
        chosen = F.max(F.struct("depth", "node", "conv_id", "weight")).alias("centre")
        centres = going.join(large, "piece").filter(F.col("weight") * 2 > F.col("whole")).groupBy("piece").agg(chosen)
        centres = stored(centres, "trie_centres")
        at = F.col("centre.node")
        under = begun.join(centres, F.col("parent") == at).select("piece", "conv_id", begun["node"].alias("child"))
        way = begun.join(
            centres.select("piece", F.col("centre.conv_id").alias("conv_id"), F.col("centre.depth").alias("until")), "conv_id"
        ).filter("depth < until")
        way = way.select("piece", "node", F.lit(True).alias("above"))
        marked = (
            going.join(centres, "piece")
            .join(under, ["piece", "conv_id"], "left")
            .join(way, ["piece", "node"], "left")
            .withColumn("child", F.when(F.col("depth") > F.col("centre.depth"), F.col("child")))
        )
        marked = stored(marked, "trie_marked")
        centre = F.col("node") == at
        totals = marked.filter(centre | F.col("child").isNotNull()).groupBy("piece").agg(*[F.sum(c).alias(c) for c in SUMS])
        added.append(marked.filter(centre | F.col("above")).select("piece", "node").join(totals, "piece").select("node", *SUMS))
        going = marked.filter(~centre).select(
            F.coalesce("child", "piece").alias("piece"),
            *[c for c in nodes.columns if c != "weight"],
            (F.col("weight") - F.when(F.col("above"), F.col("centre.weight")).otherwise(0)).alias("weight"),
        )
    rest = reduce(DataFrame.unionByName, small).select("piece", "node", "parent", "depth", *SUMS)
    rest = rest.repartition("piece").sortWithinPartitions("piece", F.desc("depth"))
    added.append(rest.mapInArrow(_sum_pieces, "node binary, n_leaves bigint, saved_tokens bigint"))
    return reduce(DataFrame.unionByName, added).groupBy("node").agg(*[F.sum(c).alias(c) for c in SUMS])


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined parts of each node; rows come node by node, the parts in order."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    for batch in batches:
        finished = []
        for row_node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if row_node != node:
                if digest:
                    finished.append(done())
                node, digest = row_node, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield from finished
    if digest:
        yield done()


def _ends(begun: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node, in numeric order."""
    ends = begun.filter("after = 0").select("node", "conv_id", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part"))
    parts = ends.groupBy("node", "part").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = parts.repartition("node").sortWithinPartitions("node", "part")
    return ordered.select("node", "ids").mapInArrow(_hash_lists, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) may name further ones without a turn. Returns a row per node:
    ``conv_id``, the smallest of the conversations that begin so; ``depth`` in turns, 0 for the root;
    ``parent_conv_id``, the same of the node above; ``n_convs``; ``n_children``; ``n_leaves``, the
    nodes without children at or below it; ``saved_tokens``, the words that need no repeating if each
    turn at or below it is kept once; and ``ends_sha256``, a digest of the conversations that end here
    (numbers in ascending order, joined by commas).

    Turns without a number come first, those of equal number in order of role and text. A null role or
    text counts as empty, a repeated row is a turn said twice, and rows without ``conv_id`` are left out.
    Other columns are ignored. Without conversations there are no nodes.
    """
    begun = stored(beginnings(turns, turns if conversations is None else conversations), "beginnings")
    nodes = begun.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.first("n_words").alias("n_words"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("after") + 1).alias("weight"),
    )
    nodes = stored(nodes, "trie_nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(
        nodes.join(children, "node", "left")
        .join(parents, "parent", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("bigint"))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_words")),
        "trie_nodes",
    )
    sums = roll_up(nodes.select("node", "parent", "depth", "conv_id", "weight", *SUMS), begun)
    return (
        nodes.drop(*SUMS)
        .join(sums, "node")
        .join(_ends(begun), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *SUMS,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
