"""Connected components of a graph given as pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstream.llm.storage import stored


def connected_components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``pairs``; a component is its smallest node.

    Neighbours are moved, step by step, to the smallest node in sight until
    only stars are left; the number of steps grows with the logarithm of the
    longest path. Each step is a table in the shared folder. Pairs may repeat,
    come in either direction, or join a node with itself.
    """
    x, y = F.col(a).cast("long"), F.col(b).cast("long")
    edges = stored(pairs.select(F.greatest(x, y).alias("node"), F.least(x, y).alias("root")).where("root IS NOT NULL").distinct(), "edges")
    loops = edges.where("node = root").select("node", F.col("node").alias("component"))
    edges, before = edges.where("node > root"), None
    while True:
        both = edges.select("node", F.col("root").alias("other")).union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        up = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
        lowest = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(lowest, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node > root")
        edges = stored(down.union(lowest).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select("node", F.col("root").alias("component")).union(edges.select("root", "root"))
    return stars.union(loops).groupBy("node").agg(F.min("component").alias("component"))


def components_of_similar(lists: DataFrame, order: list[str], similar: Callable[[DataFrame], DataFrame],
                          possible: Callable[[str, str], Column], growth: int = 16) -> DataFrame:
    """``node, component`` of the nodes that are similar to others, where similar nodes share an element.

    ``lists`` has a row for each ``element`` of each ``node``. ``possible`` is a
    cheap condition on the rows of two nodes, given their aliases; ``similar``
    takes pairs ``a, b`` and returns those that are similar.

    The nodes with one element in common are not all paired. At first one of
    them, the first by ``order``, is held against the others, and then leaves. A
    thousand copies of a text are connected by that. While nodes with a common
    element are still apart, ``growth`` times as many are held against the
    others in each round, until all have been.
    """
    columns = lists.columns
    lists = stored(lists.withColumn("component", F.col("node")), "element-lists")
    components, pivots = lists.select("node", "component").limit(0), 1
    while True:
        # Elements whose nodes are all connected have nothing left to find, and of
        # elements with the same nodes one is enough.
        spread = lists.groupBy("element").agg(
            F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
            F.bit_xor(F.xxhash64("node")).alias("members"), F.min("node").alias("first")) \
            .where("low < high").dropDuplicates(["members", "n", "first"]).select("element")
        lists = stored(lists.join(spread, "element"), "open-lists")
        if lists.isEmpty():
            return components
        central = Window.partitionBy("element").orderBy(*order, "node")
        held = stored(lists.withColumn("place", F.row_number().over(central)).where(F.col("place") <= pivots).drop("place"), "pivots")
        apart = (F.col("x.element") == F.col("y.element")) & (F.col("x.component") != F.col("y.component"))
        candidates = lists.alias("x").join(held.alias("y"), apart & possible("x", "y")) \
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        components = stored(connected_components(similar(candidates.distinct()).union(components)), "components")
        lists = lists.join(held, ["element", "node"], "left_anti").drop("component").join(components, "node", "left") \
            .select(*columns, F.coalesce("component", "node").alias("component"))
        pivots *= growth
