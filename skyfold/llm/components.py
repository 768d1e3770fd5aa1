"""Connected components of a table of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.joins import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node in ``links(a, b)``.

    Each round hangs every node's larger neighbours on the smallest neighbour, then its
    smaller ones. That never lets the table grow, however large a component is, and the
    number of rounds grows with the logarithm of the longest path. Nodes may be of any
    ordered type. Links with a null end and links of a node to itself are ignored.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = materialize(links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("b"), F.least("a", "least").alias("least"))
        stars = links.join(least, "b").select("a", F.col("least").alias("b")).distinct()

        lowest = stars.groupBy("a").agg(F.min("b").alias("least"))
        moved = stars.join(lowest, "a").where("b > least").select("b", "least")
        links = materialize(moved.union(lowest).toDF("a", "b").distinct())

        # Done when each node hangs on one root and no root hangs on anything.
        roots = links.select("b").distinct()
        single = links.count() == links.select("a").distinct().count()
        if single and links.join(roots.toDF("a"), "a", "left_semi").isEmpty():
            return links.union(roots.select("b", F.col("b").alias("root"))).toDF("node", "root")
