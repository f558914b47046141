"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstream.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Groups that the documents of one source and size class are dealt over, so
#: that no task has to number a whole source.
SPREAD = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    Sources in code point order (null last) take ``weights`` in turn and divide
    ``share`` times all words by them. A target stops at ``most`` times the
    source's size; what is above is divided among the others in the same way.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(in_order) - 1) % len(weights) + 1)
    # The sources whose targets stop are those with the least room for their
    # weight. Walking up from there, the level (words for a weight of one)
    # rises until the first source that can take its part.
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) \
        / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        totals.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("room"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("room", F.col("weight") * F.col("level")).alias("target"))
    )


def _start(seed: int, source: Column) -> Column:
    """One offset between 0 and 1 for each source, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 30)) / F.lit(float(1 << 30))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often each document enters a mix of sources with given weights.

    Every document of a source is expected ``target / source_size`` times. The
    expected copies are summed up along the source, from short to long
    documents, and a document is taken once for each integer that the sum, plus
    one random offset, passes at it. Neighbours in that order are of like
    length, so the words taken stay close to the target.

    Takes ``doc_id, text, source``; other columns don't matter. Returns one row
    per row: ``doc_id, size, source_size, target, copies, taken``, sizes in
    words. Null and empty texts have no words; they get copies, but add
    nothing. A null source is a source of its own. Repeated rows count as
    documents of their own. No documents give no rows.
    """
    sizes = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, most)
    placed = sizes.select(
        "*", F.floor(8 * F.log2(F.col("size") + 1)).alias("size_class"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SPREAD)).alias("part"))
    group = ["source", "size_class", "part"]
    along = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*group).agg(F.count("*").alias("n")).select(
        *group, F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before"))
    within = Window.partitionBy(*group).orderBy("size", "doc_id")
    ranked = placed.withColumn("rank", F.row_number().over(within)).alias("d")
    joined = ranked.join(before.alias("b"), F.expr(" AND ".join(f"d.{c} <=> b.{c}" for c in group))).join(
        targets.alias("t"), F.expr("d.source <=> t.source"))
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(most), F.col("target") / F.col("source_size"))).otherwise(0.0)
    place = F.col("before") + F.col("rank")
    offset = _start(seed, F.col("d.source"))
    copies = (F.floor(rate * place + offset) - F.floor(rate * (place - 1) + offset)).cast("long")
    return joined.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))
