"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``id`` and
    ``component``. Each round points every id at the smallest id it knows of
    and passes that on to its neighbours, so long chains halve in length. All
    state stays in tables; only the number of changed links reaches the driver.
    """
    a, b = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(links.select(b.alias("id"), a.alias("to")).filter("id > to").distinct(), "links")
    while True:
        # Larger neighbours of each id move to its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        moved = both.filter("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        # Smaller neighbours, and the id itself, move to the smallest of them.
        least = moved.groupBy("id").agg(F.min("to").alias("least"))
        down = moved.join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        after = stored(down.unionByName(least.select("id", F.col("least").alias("to"))).filter("id > to").distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select("id", F.col("to").alias("component"))
        edges = after
