"""Feature preparation: min-max scaling, one-hot levels, z-scores, median and quartile groups.

Fitting runs one aggregate and brings only its small result (minima, maxima,
level lists, quantiles) to the driver; transforming is a single projection.
Encoded rows carry their features as one ``array<double>`` column, which keeps
wide matrices inside one generated expression and converts to MLlib vectors at
the model boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class FeatureSpec:
    continuous: tuple[str, ...]
    nominal: tuple[str, ...]
    flags: tuple[str, ...]


# The cohort's predictors: 4 continuous, 14 nominal, 8 binary.
COHORT_FEATURES = FeatureSpec(
    continuous=("age", "size", "in_situ_malignant_total", "benign_tumors_total"),
    nominal=("race", "income", "site", "grade", "stage", "histology", "ajcc_t", "ajcc_n", "ajcc_m",
             "extension", "lymph_nodes", "mets", "surgery", "rad_sequence"),
    flags=("sex", "hispanic", "married", "first_primary", "polyposis", "scope", "radiation", "chemo"),
)


def scaled(x: Column, lo: float, hi: float) -> Column:
    """(x - min) / (max - min); a zero range divides by 1.  Values are not clipped."""
    rng = hi - lo
    return (x.cast("double") - F.lit(float(lo))) / F.lit(float(rng if rng != 0 else 1.0))


@dataclass
class Encoder:
    """A fitted encoding: per continuous column its range, per nominal column its levels."""
    spec: FeatureSpec
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    levels: dict[str, list] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        out = list(self.spec.continuous)
        for c in self.spec.nominal:
            out += [f"{c}_{level_text(v)}" for v in self.levels[c]]
        out += list(self.spec.flags)
        return out

    def columns(self) -> list[Column]:
        cols = [scaled(F.col(c), *self.ranges[c]) for c in self.spec.continuous]
        for c in self.spec.nominal:
            cols += [F.col(c).eqNullSafe(F.lit(v)).cast("double") for v in self.levels[c]]
        cols += [F.col(c).cast("double") for c in self.spec.flags]
        return cols

    def transform(self, df: DataFrame, keep: Sequence[str] = (), out: str = "features") -> DataFrame:
        return df.select(*keep, F.array(*self.columns()).alias(out))


def level_text(v) -> str:
    return str(v)


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    if not columns:
        return {}
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                 *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    return {c: (float(row[f"lo_{c}"]), float(row[f"hi_{c}"])) for c in columns}


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Distinct non-null values of each column, sorted in the column's own type.

    Levels compare exactly: values that differ only in case stay apart.
    """
    if not columns:
        return {}
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in columns]).first()
    return {c: list(row[c] or []) for c in columns}


def fit_encoder(df: DataFrame, spec: FeatureSpec = COHORT_FEATURES) -> Encoder:
    return Encoder(spec, fit_ranges(df, spec.continuous), fit_levels(df, spec.nominal))


def long_form(df: DataFrame, names: Sequence[str], key: str, features: str = "features",
              keep: Sequence[str] = ()) -> DataFrame:
    """One row per key and feature: (key, *keep, feature, value)."""
    name_arr = F.array(*[F.lit(n) for n in names])
    return df.select(key, *keep, F.posexplode(features).alias("_i", "value")).select(
        key, *keep, F.element_at(name_arr, F.col("_i") + 1).alias("feature"), "value")


def minmax_long(df: DataFrame, ranges: dict[str, tuple[float, float]], key: str) -> DataFrame:
    """Scaled values as (key, column_name, value)."""
    structs = [F.struct(F.lit(c).alias("column_name"), scaled(F.col(c), lo, hi).alias("value"))
               for c, (lo, hi) in ranges.items()]
    return df.select(key, F.explode(F.array(*structs)).alias("_s")).select(key, "_s.*")


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """z = (x - mean) / population SD per column; a constant column becomes 0."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    exprs = {}
    for c in columns:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        exprs[c] = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(exprs)


def median_split(df: DataFrame, column: str, below: str, above: str, out: str) -> DataFrame:
    """Label rows at or below the median ``below``, the rest ``above``."""
    m = df.agg(F.percentile(F.col(column).cast("double"), 0.5)).first()[0]
    return df.withColumn(out, F.when(F.col(column) <= F.lit(m), below).otherwise(above))


QUARTILE_LABELS = ("<= 25th percentile", "25th-75th percentile", "> 75th percentile")


def quartile_groups(df: DataFrame, column: str, out: str, labels=QUARTILE_LABELS) -> DataFrame:
    """Right-closed groups at the 25th and 75th percentiles, minimum included.

    Fails, naming the column, when any two of min, q25, q75 and max coincide.
    """
    x = F.col(column).cast("double")
    row = df.agg(F.min(x).alias("lo"), F.percentile(x, [0.25, 0.75]).alias("q"),
                 F.max(x).alias("hi")).first()
    q25, q75 = row["q"]
    edges = [row["lo"], q25, q75, row["hi"]]
    if len(set(edges)) < 4:
        raise ValueError(f"quartile edges of column {column} are not distinct: {edges}")
    return df.withColumn(out, F.when(x <= F.lit(q25), labels[0]).when(x <= F.lit(q75), labels[1])
                         .otherwise(labels[2]))
