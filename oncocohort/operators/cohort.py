"""Cohort selection: exclusions, first record per patient, age range, complete cases.

The steps run in the study's order.  Deduplication is an aggregate
(``min_by`` over the arrival key) rather than a window, so a patient with very
many resubmissions is reduced map-side before the shuffle instead of landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import digits_to_int, lenient_int

STEP_NAMES = ("all rows", "other cause deaths", "short follow-up", "months at least 1",
              "first record per patient", "age 20 to 80", "complete cases")


def with_duration(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``age`` (digits of age_text) and ``months`` (all-digit survival text)."""
    return raw.withColumns({"age": digits_to_int("age_text"), "months": lenient_int("survival_months")})


def keep_other_cause(df: DataFrame | None = None) -> Column:
    """Step 1: drop deaths from other or unknown causes; a missing cause stays."""
    return ~F.coalesce(F.col("other_cause_death").isin(list(P.OTHER_CAUSE_DEATHS)), F.lit(False))


def keep_followup(horizon: int = P.FIVE_YEARS) -> Column:
    """Step 2: drop living patients followed for less than the horizon (SQL three-valued logic)."""
    return ~((F.col("months") < horizon) & (F.col("vital_status") == "Alive"))


def keep_min_months(lo: int = 1) -> Column:
    return F.col("months") >= lo


def keep_age(lo: int = P.AGE_RANGE[0], hi: int = P.AGE_RANGE[1]) -> Column:
    return F.col("age").between(lo, hi)


def complete_case(columns: list[str], nullable=P.COHORT_NULLABLE) -> Column:
    """Step 6: no missing value outside ``nullable`` and no unknown-value code."""
    cond = F.lit(True)
    for c in columns:
        if c not in nullable:
            cond = cond & F.col(c).isNotNull()
    sentinels = {"tumor_size_cs": P.UNKNOWN_SIZE, "extension_cs": P.UNKNOWN_EXTENSION,
                 "lymph_nodes_cs": P.UNKNOWN_NODES, "mets_at_dx_cs": P.UNKNOWN_METS,
                 "surgery_code": P.UNKNOWN_SURGERY}
    for c, codes in sentinels.items():
        if c in columns:
            cond = cond & ~F.coalesce(F.col(c).isin(list(codes)), F.lit(False))
    if "scope_regional_ln" in columns:
        cond = cond & ~F.col("scope_regional_ln").eqNullSafe(P.UNKNOWN_SCOPE)
    return cond


def first_per_key(df: DataFrame, key: str = "patient_id",
                  order_by: tuple[str, ...] = ("received_at", "record_id")) -> DataFrame:
    """Keep the first row of each key by ``order_by`` (earliest arrival, then smaller id).

    Planned as an aggregate with a map-side partial step, so it stays balanced
    when one key holds a large share of the rows.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(
        F.min_by(F.struct(*others), F.struct(*order_by)).alias("_first"))
    return picked.select(key, "_first.*").select(*df.columns)


def selected(raw: DataFrame, open_cases: bool = False) -> DataFrame:
    """Rows that may enter the cohort, before deduplication, with age and months.

    With ``open_cases`` these are the living patients whose follow-up is still shorter
    than the horizon, which the cohort leaves out.
    """
    df = with_duration(raw).filter(keep_other_cause())
    followed = (F.col("months") < P.FIVE_YEARS) & (F.col("vital_status") == "Alive") if open_cases else keep_followup()
    return df.filter(followed).filter(keep_min_months())


def cohort_rows(raw: DataFrame, carry: dict[str, Column], open_cases: bool = False) -> DataFrame:
    """patient_id, age, months and y5 of the analysis cohort, one row per patient, with the columns ``carry``.

    ``carry`` names expressions over the raw columns.  Records outside the age range or with
    missing values still count as their patient's first, but they take no values along, so only
    rows that may stay are recoded and most are narrow when the first records are picked.
    """
    values = {"age": F.col("age"), "months": F.col("months")} | {
        n: c for n, c in carry.items() if n not in ("patient_id", "age", "months", "y5")}
    rows, arrival = selected(raw, open_cases), F.struct("received_at", "record_id").alias("arrival")
    fits = F.coalesce(keep_age() & complete_case(raw.columns), F.lit(False))
    full = rows.filter(fits).select("patient_id", arrival, F.struct(*[c.alias(n) for n, c in values.items()]).alias("first"))
    bare = rows.filter(~fits).select("patient_id", arrival, F.lit(None).cast(full.schema["first"].dataType).alias("first"))
    picked = full.union(bare).groupBy("patient_id").agg(F.min_by("first", "arrival").alias("first"))
    df = picked.filter(F.col("first").isNotNull()).select("patient_id", "first.*")
    return df.withColumn("y5", (F.col("months") >= P.FIVE_YEARS).cast("int"))


def membership(raw: DataFrame) -> DataFrame:
    """The cohort's key, year, age, months and five-year label."""
    carried = {c: F.col(c) for c in ("record_id", "diag_year")}
    return cohort_rows(raw, carried).select("patient_id", "record_id", "diag_year", "age", "months", "y5")


def attrition(raw: DataFrame) -> DataFrame:
    """Rows left after each cohort step, in order (step 0 is every row)."""
    raw_columns = raw.columns
    df = with_duration(raw)
    c1 = F.coalesce(keep_other_cause(), F.lit(False))
    c2 = c1 & F.coalesce(keep_followup(), F.lit(False))
    c3 = c2 & F.coalesce(keep_min_months(), F.lit(False))
    before = df.agg(F.count("*").alias("s0"), F.count_if(c1).alias("s1"),
                    F.count_if(c2).alias("s2"), F.count_if(c3).alias("s3"))
    deduped = first_per_key(selected(raw).select("patient_id", "received_at", "record_id", "age",
                                                 complete_case(raw_columns).alias("complete")))
    c5 = F.coalesce(keep_age(), F.lit(False))
    c6 = c5 & F.coalesce(F.col("complete"), F.lit(False))
    after = deduped.agg(F.count("*").alias("s4"), F.count_if(c5).alias("s5"),
                        F.count_if(c6).alias("s6"))
    stacked_before = before.selectExpr(_stack_steps(range(0, 4)))
    stacked_after = after.selectExpr(_stack_steps(range(4, 7)))
    return (stacked_before.unionByName(stacked_after)
            .select(F.col("step").cast("int"), "name", F.col("rows_left").cast("long")))


def _stack_steps(steps) -> str:
    items = ", ".join(f"{i}, '{STEP_NAMES[i]}', s{i}" for i in steps)
    return f"stack({len(steps)}, {items}) as (step, name, rows_left)"


def resubmitted_rows(raw: DataFrame, submission: tuple[str, ...] = ("record_id", "received_at", "batch_id")) -> DataFrame:
    """Rows that repeat an earlier one in every column but those of the submission, with that first row.

    Copies meet by a digest of their columns, nulls included, and are ranked without
    gathering a large group in one task.
    """
    content = [c for c in raw.columns if c not in submission]
    digest = F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)
    ranked = duplicate_rows(raw.select("record_id", "received_at", F.struct(
        digest.alias("digest"), "patient_id").alias("copied")), "copied")
    first = ranked.filter(F.col("arrival") == 1).select("copied", F.col("record_id").alias("original_record_id"))
    return ranked.filter(F.col("arrival") > 1).join(first, "copied").select(
        "record_id", "copied.patient_id", "original_record_id", F.col("arrival").alias("copy_number"))


def duplicate_rows(raw: DataFrame, key: str = "patient_id",
                   order_by: tuple[str, ...] = ("received_at", "record_id")) -> DataFrame:
    """Every row whose key repeats, with its 1-based arrival rank and the key's row count."""
    from .ranking import rank_within

    counts = raw.groupBy(key).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    repeated = raw.select("record_id", key, *[c for c in order_by if c not in ("record_id", key)]) \
        .join(counts, key, "left_semi")
    week = F.floor(F.unix_micros(F.col(order_by[0])) / F.lit(7 * 86_400_000_000))
    ranked = rank_within(repeated, [key], list(order_by), rank_col="arrival", bucket_by=week)
    return ranked.join(counts, key).select(
        "record_id", key, "received_at", F.col("arrival").cast("int"), "copies")
