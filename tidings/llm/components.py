"""Connected components of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node in ``links``; a component is named by its smallest node.

    Each step hooks every node to its smallest neighbour, follows two hooks,
    and contracts the links accordingly, until none is left. No step gathers a
    node's neighbours: minima combine before the shuffle, and the joins read
    stored tables, so adaptive execution splits a hub's rows. Self links and
    links with a null end are ignored, but keep their nodes out of the result.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    links = saved(links, "links")
    found = None
    while found is None or not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        hooks = saved(hooks.select("node", F.least("node", "root").alias("root")), "hooks")
        hooks = saved(_follow(hooks, "root", hooks), "roots")
        links = _follow(_follow(links, "a", hooks), "b", hooks).where("a <> b").distinct()
        links = saved(links, "links")
        found = hooks if found is None else saved(_follow(found, "root", hooks), "components")
    return found.withColumnRenamed("root", "component")


def _follow(df: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """Replace ``column`` by the root that its node hooks to, where there is one."""
    to = hooks.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined = df.join(to, df[column] == to["_node"], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_node", "_root")
