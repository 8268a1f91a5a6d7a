"""Connected components of an undirected graph held as a DataFrame of links.

Links are rewritten until every node points straight at the smallest node of its
component.  Each round lets a node hand its larger neighbours, then its smaller
ones, to the smallest node it knows, which roughly squares the distance covered,
so rounds grow with the logarithm of the longest path.  A node with very many
links is a skewed join key, which adaptive execution splits; no group is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """One rewriting step over links (a, b) with a > b."""
    seen = links
    if larger_only:
        seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = seen.join(least, "a")
    if larger_only:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.filter(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns node and root for every linked node; root is the smallest node it reaches.

    Links to itself and links with a null end are ignored; a table without links
    gives an empty result.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    links = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = cut_lineage(_towards_minimum(_towards_minimum(links, True), False))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
