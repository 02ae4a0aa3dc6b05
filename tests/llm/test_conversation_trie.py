"""The conversation trie against plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentwatch.llm.conversation_trie import beginnings, conversation_trie, roll_up

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        above = min(members[node[:-1]]) if node else None
        counts = len(members[node]), len(children[node]), leaves[node], saved[node]
        rows.add((min(members[node]), len(node), above, *counts, digest))
    return rows


def invented() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(2)
    said = {i: [("user", f"say {rng.choice('ab')}") for _ in range(rng.randint(0, 7))] for i in range(120)}
    said |= {i: [("user", "hello there")] * 3 for i in range(200, 5000, 60)}
    return said | {7000: [("user", f"turn {i}") for i in range(300)], 7001: [("", "")], 7002: [("", ""), ("", "x")]}


def table(spark, conversations):
    rows = [(c, i, role or None, text or None, "n", "d") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")


def test_trie_equals_plain_python(spark):
    conversations = invented()
    rows = [tuple(r) for r in conversation_trie(*table(spark, conversations)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(conversations)


@pytest.mark.parametrize("piece_nodes", [1, 40])
def test_splitting_at_centroids_changes_no_sum(spark, piece_nodes):
    begun = beginnings(*table(spark, invented())).cache()
    nodes = begun.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.sum(F.col("after") + 1).alias("weight"),
        F.count(F.lit(1)).alias("n_leaves"),
        F.sum("n_words").cast("bigint").alias("saved_tokens"),
    )
    whole, split = (
        {bytes(r.node): (r.n_leaves, r.saved_tokens) for r in roll_up(nodes, begun, size).collect()} for size in (10**6, piece_nodes)
    )
    assert whole == split and len(whole) > 300


def test_repeated_turns_and_missing_numbers(spark):
    rows = [(1, None, "user", "first"), (1, 3, "b", "x"), (1, 3, "a", "y"), (1, 3, "a", "y"), (None, 1, "user", "lost")]
    found = conversation_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert {tuple(r) for r in found} == expected({1: [("user", "first"), ("a", "y"), ("a", "y"), ("b", "x")]})
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
