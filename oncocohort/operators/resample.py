"""SMOTE: balance two classes with synthetic minority rows.

Each synthetic row is ``x + u (z - x)`` where x is a minority row and z one
of its k nearest other minority rows.  Draws come from keyed hashes of the
synthetic row number, so the output does not depend on partitioning.  The work
is a neighbour join on the minority class, a range of synthetic ids, and three
equi-joins — nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.draws import key_draw
from .neighbors import knn_join
from .ranking import draw_bucket, rank_within


def smote(df: DataFrame, label: str = "y5", key: str = "patient_id", features: str = "features",
          k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows (``is_synthetic`` 0) plus synthetic minority rows (1) until classes are equal.

    Output columns: ``row_id`` (the key for real rows, -1, -2, ... for synthetic
    ones), ``is_synthetic``, the label and the features.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}
    real = df.select(F.col(key).cast("long").alias("row_id"), F.lit(0).alias("is_synthetic"),
                     F.col(label).cast("int").alias(label), features)
    if len(counts) < 2:
        return real
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    n_min, deficit = counts[minority], counts[majority] - counts[minority]
    if deficit == 0 or n_min < 2:
        return real
    spark = df.sparkSession
    mino = df.filter(F.col(label) == minority).select(F.col(key).cast("long").alias("_id"),
                                                      F.col(features).alias("_x"))
    kk = min(k, n_min - 1)
    nn = knn_join(mino, mino, kk + 1, "_id", "_id", "_x")
    nn = nn.filter(F.col("query_id") != F.col("neighbour_id"))
    nn = rank_within(nn, ["query_id"], ["rank"], rank_col="_nr").filter(F.col("_nr") <= kk)
    indexed = rank_within(mino.withColumn("_d", key_draw(f"smote-index{seed}", "_id")), [],
                          ["_d", "_id"], rank_col="_idx",
                          bucket_by=draw_bucket("_d")).withColumn("_idx", F.col("_idx") - 1)
    syn = spark.range(deficit).select(
        F.col("id").alias("_s"),
        F.least(F.floor(key_draw(f"smote-base{seed}", "id") * n_min), F.lit(n_min - 1))
        .cast("long").alias("_idx"),
        (F.least(F.floor(key_draw(f"smote-nb{seed}", "id") * kk), F.lit(kk - 1)) + 1)
        .cast("int").alias("_nr"),
        (key_draw(f"smote-gap{seed}", "id") - F.lit(0.5 / 4294967296.0)).alias("_u"))
    base = syn.join(indexed.select("_idx", F.col("_id").alias("query_id"), F.col("_x").alias("_bx")),
                    "_idx")
    with_nb = base.join(nn.select("query_id", "_nr", "neighbour_id"), ["query_id", "_nr"])
    with_z = with_nb.join(mino.select(F.col("_id").alias("neighbour_id"), F.col("_x").alias("_zx")),
                          "neighbour_id")
    synth = with_z.select(
        (-(F.col("_s") + 1)).cast("long").alias("row_id"), F.lit(1).alias("is_synthetic"),
        F.lit(int(minority)).alias(label),
        F.zip_with("_bx", "_zx", lambda a, b: a + F.col("_u") * (b - a)).alias(features))
    return real.unionByName(synth)
