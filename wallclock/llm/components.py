"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallclock.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of edges (a, b: long).

    Alternates large and small stars: each node links its neighbours to the smallest node that
    it knows, first those above it, then those below. Only a minimum is gathered for a node, so
    one with very many neighbours is no burden. The number of steps grows with the logarithm of
    the longest path.
    """
    edges = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.union(least.filter("least < a").select("a", "least")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(least, "a")
        small = small.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(small.union(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
