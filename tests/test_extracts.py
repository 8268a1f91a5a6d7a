"""CSV extracts read by position, against what was written.  All values are made up."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import types as T

from oncocohort.sources.tables import import_extract, read_csv_extract

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                       T.StructField("at", T.TimestampType()), T.StructField("code", T.StringType())])
TEXTS = ["plain", " outer spaces ", "a,b", 'say ""x"" and "y"', "back\\slash\\", "two\nlines", "cr\r\nlf", "cr\ronly", "漢字 Ö 😀",
         "0012", "#not a comment", "", "na", "N/A", "'", '"', "\\", "tab\t", "null"]


def write(path, rows):
    path.mkdir()
    for part in range(2):
        with open(path / f"part-{part}.csv", "w", newline="", encoding="utf-8") as f:
            f.write('"Same, label",Same,Same,Other\n')
            csv.writer(f, lineterminator="\n").writerows(rows[part::2])
    return str(path)


def test_every_value_comes_back(spark, tmp_path):
    rows = [(i, t, "2020-01-02T03:04:05.678901Z", t) for i, t in enumerate(TEXTS)]
    path = write(tmp_path / "extract", rows + [(100, "NA", "NA", "NA"), ("NA", "x", "", "y")])
    found = {r["id"]: r for r in import_extract(spark, path, str(tmp_path / "table"), SCHEMA).collect()}
    assert len(found) == len(TEXTS) + 2
    for i, text in enumerate(TEXTS):
        assert (found[i]["note"], found[i]["code"]) == (text, text)
        assert found[i]["at"].microsecond == 678901
    assert tuple(found[100])[1:] == (None, None, None) and tuple(found[None])[1:] == ("x", None, "y")
    again = import_extract(spark, path, str(tmp_path / "table"), SCHEMA)
    assert again.count() == len(found)


@pytest.mark.parametrize("row", [(1, "too", "NA"), ("one", "x", "NA", "y")])
def test_rows_that_do_not_fit_are_errors(spark, tmp_path, row):
    with pytest.raises(Exception):
        read_csv_extract(spark, write(tmp_path / "extract", [row]), SCHEMA).collect()
