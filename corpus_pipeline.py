"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept. Its result is written as Parquet and
read back, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm.decontamination import drop_leaking_documents
from storelens.llm.language import keep_known_language
from storelens.llm.mixing import take_mixture
from storelens.llm.near_duplicates import keep_one_of_each_group
from storelens.llm.tables import read_table, saved
from storelens.llm.token_files import tokenize_stage

STAGES = [
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaking_documents),
    ("mixture", take_mixture),
    ("tokens", tokenize_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; returns doc_id, start, n_tokens, ids_crc32."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
