"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the wanted total in proportion to its weight. A source whose share
exceeds the most repetitions allowed is clamped there, and what it cannot take is shared out among
the rest by weight, until no share is above its cap. Documents are then repeated whole: every
document as often as the whole part of its source's repetitions says, and once more for documents
in seeded order until the source's target is met.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.config import materialize

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
# Parts of a source's seeded order; one task adds up one part of one source.
PARTS = 4096


def _draw(seed: int, id_col: str, text_col: str) -> Column:
    """The place of a document in its source's seeded order."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col).cast("string"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # bytes.split() breaks at exactly the six ASCII white-space characters.
    for batch in batches:
        sizes = [len(t.as_py().split()) if t.is_valid else 0 for t in batch.column("text")]
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64()), batch.column("draw")],
            names=["doc_id", "source", "size", "draw"],
        )


def source_targets(
    sources: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Target words of every source, from ``source`` and ``source_size`` (one row per source).

    Sources in code point order, null last, take the weights in turn. The level at which the free
    sources stand is found by rounds of clamping; each round is one sum over the source table.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    table = materialize(
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).withColumn(
            "cap", F.col("source_size") * F.lit(float(max_epochs))
        )
    )
    wanted = (table.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, clamped = 0.0, -1
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        kept, free, n = table.agg(
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.coalesce(F.sum(full.cast("int")), F.lit(0)),
        ).first()
        if n == clamped or not free:
            break
        level, clamped = (wanted - kept) / free, n
    target = F.least("cap", F.lit(level) * F.col("weight")) if free else F.col("cap")
    return table.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """How often the mix takes every row of ``docs``.

    Returns one row per input row: ``doc_id``, ``source``, ``draw`` (its seeded hash), ``size``
    (words), ``source_size``, ``target`` (its source's), ``copies`` and ``taken`` (words taken, copies
    counted). A source's taken words differ from its target by half of one document at most, and no
    document is taken more often than ``max_epochs`` rounded up. A null text has size 0; a null source is a source of its own. The
    draw depends on seed, identifier and text only, so reruns agree; rows that repeat all of these
    follow each other in the order and may be taken differently often. An empty table gives an
    empty result.

    The running total behind the draw is built from sums over fixed parts of each source's order,
    so a source that holds most documents is added up by many tasks.
    """
    text = F.col(text_col).cast("string")
    draw = _draw(seed, id_col, text_col)
    listed = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        text.cast("binary").alias("text"),
        draw.alias("draw"),
    )
    kinds = {f.name: f.dataType.simpleString() for f in listed.schema}
    sized = materialize(
        listed.mapInArrow(
            _count_words, f"doc_id {kinds['doc_id']}, source {kinds['source']}, size bigint, draw bigint"
        ).withColumn("part", F.pmod("draw", F.lit(PARTS)))
    )
    parts = materialize(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, total_share, max_epochs
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    known = starts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    known = known.select("p.source", "part", "before", "source_size", "target")
    within = Window.partitionBy("source", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.alias("d").join(
        known.alias("k"),
        (F.col("d.part") == F.col("k.part")) & F.col("d.source").eqNullSafe(F.col("k.source")),
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    # What whole repetitions leave of the target goes to documents whose middle lies before that mark.
    rest = F.col("target") - whole * F.col("source_size")
    more = (F.col("before") + F.col("inside") + F.col("size") / 2 < rest).cast("int")
    return joined.select(
        "doc_id", "d.source", "draw", "size", "source_size", "target", (whole + more).cast("int").alias("copies")
    ).withColumn("taken", F.col("size") * F.col("copies"))


def repeat_documents(
    docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """``docs`` with every row as often as :func:`mix_sources` takes it, all columns unchanged."""
    plan = mix_sources(docs, seed, id_col, text_col, source_col)
    taken = plan.groupBy("draw").agg(F.max("copies").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), _draw(seed, id_col, text_col).alias("draw"))
    return rows.join(taken, "draw").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
