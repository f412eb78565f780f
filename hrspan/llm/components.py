"""Connected components of a graph that is stored as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrspan.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node: rows ``id, component`` for links ``a, b`` (long).

    Each round every node steps to the neighbour (or itself) that comes first in a random order,
    and the links move to those nodes. A star is done after one round; in a chain about half of the
    nodes vanish per round, so the rounds grow with the logarithm of its length. It ends when no
    link is left between different nodes. Links with a null end are ignored.
    """
    links = stored(links.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "links")
    at, turn = None, 0
    while at is None or not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("order"), F.col(c).alias("id"))
        both = links.select("a", order("b").alias("to")).union(links.select(F.col("b"), order("a")))
        step = both.groupBy("a").agg(F.min("to").alias("to")).select(F.col("a").alias("from"), F.least("to", order("a"))["id"].alias("to"))
        step = stored(step, "steps")
        if at is None:
            at = step.selectExpr("from AS id", "to AS at")
        else:
            at = at.join(step, at["at"] == step["from"], "left").select("id", F.coalesce("to", "at").alias("at"))
        for end in ("a", "b"):
            links = links.join(step, links[end] == step["from"]).drop(end, "from").withColumnRenamed("to", end)
        links = stored(links.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "links")
        turn += 1
    least = at.groupBy("at").agg(F.min("id").alias("component"))
    return at.join(least, "at").select("id", "component")
