"""From raw documents to training tokens, in stages that each write what they keep.

    spark-submit corpus_pipeline.py <folder with the tables>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from smeltery.llm.decontamination import uncontaminated
from smeltery.llm.near_duplicates import one_per_class
from smeltery.llm.personal_data import redacted
from smeltery.llm.pieces import encoded
from smeltery.llm.quality_rules import good_documents
from smeltery.session import build_session, fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return one_per_class(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return uncontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as pieces."""
    return encoded(docs)


STAGES = [("quality rules", keep_good), ("near-duplicates", keep_distinct), ("decontamination", keep_clean), ("personal data", redact), ("pieces", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage reads what the one before has written."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = build_session(app_name="corpus")
    print(run(session, sys.argv[1]).inputFiles())
