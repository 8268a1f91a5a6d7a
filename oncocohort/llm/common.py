"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """A text column with nulls read as empty texts."""
    return F.coalesce(F.col(column), F.lit(""))


def id_remainder(column: str, modulus: int) -> Column:
    """The crc32 of an id written as text, modulo ``modulus``; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def row_key(*columns: str) -> list[Column]:
    """Join keys that tell rows apart by id and text, and never are null.

    Rows that agree in both are the same document, so what is found for one holds
    for the other; rows without an id spread by their texts instead of meeting in
    one partition.
    """
    return [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns[:-1]] + [
        F.xxhash64(text_or_empty(columns[-1]))]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a value several times, or inside the lambda of an array function, but work it out once."""
    return F.element_at(F.transform(F.array(value), body), F.lit(1))


def per_text(function: Callable, returns: str, text: Column) -> Column:
    """Apply a function of one text to a column, in Arrow batches of bounded size.

    For a struct result, given as "struct<name:type,...>" of flat types or arrays of
    them, the function returns a tuple in the order of the fields.
    """
    kind = T._parse_datatype_string(returns)

    @F.pandas_udf(kind)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [function(t) for t in texts]
            if isinstance(kind, T.StructType):
                yield pd.DataFrame(found, columns=kind.names)
            else:
                yield pd.Series(found, dtype="int64" if returns == "long" else "object")

    return run(text)
