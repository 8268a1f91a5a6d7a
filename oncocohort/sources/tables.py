"""Declared schemas of the registry feed and a loader that reads with them.

Reading with a declared schema means no inference pass over the files and a
failure, not a silent type change, when a delivery drifts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import is_folder

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TUMOR_RECORDS = _schema(
    ("record_id", L), ("patient_id", L), ("registry_code", S), ("batch_id", L), ("received_at", TS),
    ("age_text", S), ("diag_year", I), ("race", S), ("sex", S), ("hispanic", S), ("marital_status", S),
    ("income", S), ("rural_urban", S), ("survival_months", S), ("cause_specific_death", S),
    ("other_cause_death", S), ("vital_status", S), ("sequence_number", S), ("primary_site_label", S),
    ("grade", S), ("summary_stage", S), ("histologic_behavior", S), ("ajcc_t", S), ("ajcc_n", S),
    ("ajcc_m", S), ("tumor_size", S), ("nodes_examined", I), ("nodes_positive", I),
    ("tumor_size_cs", I), ("extension_cs", I), ("lymph_nodes_cs", I), ("mets_at_dx_cs", I),
    ("in_situ_malignant_total", I), ("benign_tumors_total", I), ("time_to_treatment", S),
    ("surgery_code", I), ("scope_regional_ln", S), ("surg_rad_sequence", S), ("radiation", S),
    ("chemotherapy", S), ("systemic_surg_sequence", S), ("primary_site", I), ("abstractor_note", S),
)

FOLLOWUP_UPDATES = _schema(
    ("update_id", L), ("patient_id", L), ("registry_code", S), ("reported_at", TS), ("ingested_at", TS),
    ("vital_status", S), ("survival_months", S), ("other_cause_death", S), ("source", S),
)

EXTRACT_BATCHES = _schema(
    ("batch_id", L), ("opened_at", TS), ("declared_rows", L), ("file_label", S), ("format_version", S),
)

REGISTRIES = _schema(
    ("registry_code", S), ("registry_name", S), ("region", S), ("catchment_population", L),
    ("joined_year", I),
)

SCHEMAS = {
    "tumor_records": TUMOR_RECORDS,
    "followup_updates": FOLLOWUP_UPDATES,
    "extract_batches": EXTRACT_BATCHES,
    "registries": REGISTRIES,
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed table as Parquet with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def stream_location(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern under which a table's files arrive, be it one file or a folder of parts."""
    path = table_path(source_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (source_dir, f"{name}.parquet")


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType = TUMOR_RECORDS) -> DataFrame:
    """Read a CSV extract whose columns are those of ``schema`` by position, whatever its header says.

    ``NA`` is a missing value.  A blank field is an empty text in a text column and missing
    in any other.  Every other text comes back as it was written, with outer spaces, commas,
    doubled quotes, backslashes and line breaks.  A row with too few or too many fields, or
    a value that does not fit its type, is an error that names it.

    A quoted line break looks like the end of a row, so a file is read by one task: a large
    extract should come as many files, each with its own header.
    """
    texts = T.StructType([T.StructField(f.name, S) for f in schema])
    raw = spark.read.csv(path, schema=texts, header=True, quote='"', escape='"', multiLine=True, lineSep="\n",
                         nullValue="", emptyValue="", mode="FAILFAST")
    return raw.select(*[_typed(f).alias(f.name) for f in schema])


def _typed(field: T.StructField) -> Column:
    text = F.col(field.name)
    if field.dataType == S:
        return F.when(text.isNull(), "").when(text != "NA", text)
    value = text.try_cast(field.dataType)
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} is not of type {field.dataType.simpleString()}: "), text))
    return F.when(text.isNull() | (text == "NA"), None).when(value.isNull(), wrong.cast(field.dataType)).otherwise(value)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table in place of an earlier one at ``path``, and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def import_extract(spark: SparkSession, path: str, target: str, schema: T.StructType = TUMOR_RECORDS) -> DataFrame:
    """Store a CSV extract as the table ``target`` and return it."""
    return write_table(read_csv_extract(spark, path, schema), target)
