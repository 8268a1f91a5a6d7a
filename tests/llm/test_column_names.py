"""Documents keep columns whose names the operators use themselves.  All values are made up."""

from __future__ import annotations

from oncocohort.llm.private import mask_personal_data


def test_masking_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame(
        [(1, "write to ann@example.org now", 3, "a", "b", "c"), (None, None, None, "d", "e", "f"),
         (2, "nothing here", 3, "g", "h", "i")],
        "doc_id long, text string, n_chars long, more string, id string, `spans.x` string")
    found = {r["more"]: r for r in mask_personal_data(spark, docs, "").collect()}
    assert found["a"].asDict() == {"doc_id": 1, "text": "write to [EMAIL] now", "n_chars": 20, "more": "a", "id": "b",
                                   "spans.x": "c"}
    assert tuple(found["d"]) == (None, None, None, "d", "e", "f") and found["g"]["text"] == "nothing here"
