"""Registry recodes: raw registry text to the cohort's analysis values.

Each group is a dict of ``name -> Column`` so one ``select`` applies many
rules at once; every rule reads the original raw columns.  Text compares
exactly: ``'White '`` is not ``'White'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import (digits_to_int, flag, lenient_int, map_prefixes, map_suffixes,
                                 map_values, normalize_code, null_sentinels)


def demographics() -> dict[str, Column]:
    race = F.col("race")
    income = F.col("income")
    return {
        "age": digits_to_int("age_text"),
        "race": F.when(race.isNull(), F.lit(None).cast("string"))
                 .when(race == "White", "W").when(race == "Black", "B").otherwise("Other"),
        "sex": flag("sex", ["Male"]),
        "hispanic": flag("hispanic", ["Spanish-Hispanic-Latino"]),
        "married": flag("marital_status", ["Married (including common law)"]),
        "income": F.when(income.isin(list(P.INCOME_LOW)), "Low")
                   .when(income.isin(list(P.INCOME_HIGH)), "High").otherwise("Medium"),
        "rural": F.coalesce(F.lower(F.col("rural_urban")).contains("metropolitan").cast("int"),
                            F.lit(0)),
    }


def tumor() -> dict[str, Column]:
    return {
        "months": lenient_int("survival_months"),
        "first_primary": flag("sequence_number", P.FIRST_PRIMARY, keep_null=False),
        "site": normalize_code("primary_site_label"),
        "grade": F.coalesce(map_suffixes("grade", [(g, g) for g in P.GRADES], "Unknown"),
                            F.lit("Unknown")),
        "stage": map_values("summary_stage", P.SUMMARY_STAGE, default=F.col("summary_stage")),
        "histology": F.coalesce(map_prefixes("histologic_behavior", P.HISTOLOGY, "Other"),
                                F.lit("Other")),
    }


def size_value(c: Column) -> Column:
    """Collaborative-stage size code to millimetres, unknown codes to null."""
    out = F.when(c.isin(list(P.UNKNOWN_SIZE)), F.lit(None).cast("double"))
    out = out.when(c == P.SIZE_DIFFUSE, F.lit(0.0))
    for code, mm in P.SIZE_CLASSES.items():
        out = out.when(c == code, F.lit(float(mm)))
    out = out.when(c.between(1, 989), F.lit(10.0) * F.ceil(c / F.lit(10.0)))
    return out.otherwise(c.cast("double"))


def stage_codes() -> dict[str, Column]:
    size = F.col("tumor_size_cs")
    return {
        "size": size_value(size),
        "polyposis": flag(size, [P.SIZE_DIFFUSE]),
        "extension": null_sentinels("extension_cs", P.UNKNOWN_EXTENSION),
        "lymph_nodes": null_sentinels("lymph_nodes_cs", P.UNKNOWN_NODES),
        "mets": null_sentinels("mets_at_dx_cs", P.UNKNOWN_METS),
    }


def surgery_group(c: Column) -> Column:
    out = F.when(c.isNull() | c.isin(list(P.UNKNOWN_SURGERY)), F.lit(None).cast("string"))
    for code, name in P.SURGERY_CODES.items():
        out = out.when(c == code, F.lit(name))
    for lo, hi, name in P.SURGERY_RANGES:
        out = out.when(c.between(lo, hi), F.lit(name))
    return out.otherwise(c.cast("string"))


def treatment() -> dict[str, Column]:
    scope = F.col("scope_regional_ln")
    seq = F.col("surg_rad_sequence")
    return {
        "surgery": surgery_group(F.col("surgery_code")),
        "scope": F.when(scope == "None", 0).when(scope == P.UNKNOWN_SCOPE, F.lit(None).cast("int"))
                  .otherwise(1),
        "rad_sequence": F.when(seq.isin(list(P.RAD_BEFORE)), "Rad_before")
                         .when(seq.isin(list(P.RAD_AFTER)), "Rad_after").otherwise("Other"),
        "radiation": F.when(F.col("radiation").isin(list(P.NO_RADIATION)), 0).otherwise(1),
        "chemo": flag("chemotherapy", ["Yes"]),
    }


def all_rules() -> dict[str, Column]:
    rules: dict[str, Column] = {}
    for group in (demographics(), tumor(), stage_codes(), treatment()):
        rules.update(group)
    return rules


def apply(df: DataFrame, rules: dict[str, Column], keep: list[str] | tuple = ()) -> DataFrame:
    """One projection: the kept raw columns plus every recoded column."""
    return df.select(*keep, *[c.alias(n) for n, c in rules.items()])


def recode(df: DataFrame, keep: list[str] | tuple = ("record_id",)) -> DataFrame:
    """All registry recodes of each row, beside the kept raw columns."""
    return apply(df, all_rules(), keep)
