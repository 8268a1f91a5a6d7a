"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept: documents of poor quality go, one
document of each near-duplicate group stays, personal data is masked, and the rest is
packed into sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from oncocohort.llm.packing import pack_corpus
from oncocohort.llm.private import mask_personal_data
from oncocohort.llm.quality import keep_good_documents
from oncocohort.llm.simhash import keep_one_per_group
from oncocohort.session import shared_dir

STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_per_group),
    ("personal data", mask_personal_data),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces.

    Every stage's result is written as Parquet to the shared folder and read again,
    so a lost executor costs at most the stage under way.
    """
    root = os.path.join(shared_dir(spark), "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{root}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
