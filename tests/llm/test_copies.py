"""Exact and near duplicates, source mixing and sharding on small invented rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from rentwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rentwatch.llm.mixing import mix_sources, repeat_documents
from rentwatch.llm.near_dedup import drop_near_duplicates, near_duplicates
from rentwatch.llm.sharding import assign_shards, permute

# Columns that operators also use inside must pass through untouched.
SCHEMA = "doc_id bigint, text string, source string, keep_id string, node string, row string, digest string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "k", "n", "r", "d") for i, t, s in rows], SCHEMA).repartition(3)


ODD = [
    (1, "a b", "x"),
    (2, "a b", None),
    (3, None, "x"),
    (4, "", "y"),
    (5, "A b", "x"),
    (6, "long " * 30_000, "y"),
    (6, "long " * 30_000, "y"),
    (None, "a b", "x"),
    (None, "only", "x"),
]


def test_exact_duplicates_on_odd_rows(spark):
    found = exact_duplicates(table(spark, ODD)).collect()
    assert len(found) == len(ODD)
    by_text = {r.text_sha256: (r.keep_id, r.group_size) for r in found}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert by_text[digest("a b")] == (2, 3)
    assert by_text[digest("")] == (4, 2)
    assert by_text[digest("only")] == (None, 1)
    assert {r.doc_id for r in found if r.kept} == {2, 4, 5, 6, None}


def test_one_row_of_each_text_stays(spark):
    left = drop_exact_duplicates(table(spark, ODD))
    assert left.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({t or "" for _, t, _ in ODD})


def near_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows, number = [], 0
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 200]))]
        for _ in range(rng.choice([1, 2, 8])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 3, 9])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((number, " ".join(text), "s"))
            number += 1
    return rows + [(number, None, "s"), (number + 1, "", "s"), (number + 2, "two words", "s")]


def true_classes(rows):
    bags = {}
    for i, text, _ in rows:
        w = (text or "").split()
        bags[i] = Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter({(): 1})
    group = {i: i for i in bags}
    for a in bags:
        for b in bags:
            shared = (bags[a] & bags[b]).total()
            if a < b and shared >= 0.8 * (bags[a].total() + bags[b].total() - shared):
                old, new = group[b], group[a]
                group = {k: new if v == old else v for k, v in group.items()}
    classes = defaultdict(set)
    for i, g in group.items():
        classes[g].add(i)
    return sorted(map(sorted, classes.values()))


def test_near_duplicates_match_comparing_every_pair(spark):
    rows = near_rows()
    found = defaultdict(set)
    for r in near_duplicates(table(spark, rows)).collect():
        found[r.class_id].add(r.doc_id)
    assert sorted(map(sorted, found.values())) == true_classes(rows)
    assert all(max(members) == kept for kept, members in found.items())
    assert {r.doc_id for r in drop_near_duplicates(table(spark, rows)).collect()} == set(found)


def test_mix_meets_capped_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 11 else None) for i in range(900)]
    rows += [(900 + i, "w " * 50, "a") for i in range(90)]
    found = mix_sources(table(spark, rows)).collect()
    taken, facts = Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        facts[r.source] = (r.source_size, r.target)
        assert r.taken <= 2 * r.size
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    assert {s: f[0] for s, f in facts.items()} == dict(sizes)
    assert sum(f[1] for f in facts.values()) == pytest.approx(1.5 * sum(sizes.values()))
    free = {s: f[1] / w for (s, f), w in zip(sorted(facts.items(), key=lambda x: (x[0] is None, x[0])), [5, 2, 1, 5])
            if f[1] < 2 * f[0] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert all(abs(taken[s] - facts[s][1]) <= 25 for s in facts)
    again = mix_sources(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)
    copies = Counter(r.doc_id for r in repeat_documents(table(spark, rows)).collect())
    assert copies == Counter({r.doc_id: r.copies for r in found if r.copies})


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_covers_every_number_once(spark, n):
    assert sorted(r.id for r in permute(spark.range(n), "id", n).collect()) == list(range(n))


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i // 2, "same" if i % 3 else None, "s") for i in range(500)] + [(None, "same", "s")] * 20
    slots = defaultdict(list)
    for r in assign_shards(table(spark, rows), shards=7).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize("job", [exact_duplicates, near_duplicates, mix_sources, assign_shards, drop_exact_duplicates])
def test_empty_table_gives_no_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
