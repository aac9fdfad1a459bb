"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.tables import new_run_dir, write_table


def write_links(df: DataFrame, path: str) -> DataFrame:
    """Store a shuffled table of links or groups in fewer, larger files than the documents take."""
    spark = df.sparkSession
    files = int(spark.conf.get("spark.sql.shuffle.partitions")) // 16
    return write_table(df.coalesce(max(spark.sparkContext.defaultParallelism, files)), path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two id columns, in any direction and with repeats.  Returns ``node`` and
    ``component`` for every node that is not itself the smallest of its component.

    Each round points every node at its smallest neighbour, links its other neighbours to
    that one, and lets pointers skip a step, so the number of rounds grows with the
    logarithm of the longest path.  Rounds are stored, and stars of any size are spread
    over tasks because the joins are between stored tables.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, None, "components")
    a, b = (F.col(c) for c in links.columns)
    edges = write_links(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct(),
        f"{folder}/links",
    )
    turn = 0
    while True:
        turn += 1
        nearest = write_links(edges.groupBy("node").agg(F.min("to").alias("near")), f"{folder}/{turn}-nearest")
        further = nearest.select(F.col("node").alias("near"), F.col("near").alias("next"))
        pointers = nearest.join(further, "near", "left").select(
            "node", F.coalesce("next", "near").alias("to"), F.col("next").isNotNull().alias("moved")
        )
        others = edges.join(nearest, "node").where("to != near").select(
            F.col("to").alias("node"), F.col("near").alias("to"), F.lit(True).alias("moved")
        )
        both = pointers.union(others).groupBy("node", "to").agg(F.max("moved").alias("moved"))
        edges = write_links(both, f"{folder}/{turn}-links")
        if not edges.where("moved").limit(1).count():
            return edges.select("node", F.col("to").alias("component"))
