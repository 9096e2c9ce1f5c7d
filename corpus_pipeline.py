"""From raw documents to a mixed, deduplicated training corpus in token files.

Each stage works on all documents that the one before kept. All but the last return the columns of
`documents`; the last lists what its token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.academy import work_dir
from lectern.llm.contamination import drop_contaminated
from lectern.llm.mixing import take_mixture
from lectern.llm.near_copies import drop_near_copies
from lectern.llm.quality import keep_good
from lectern.llm.token_files import tokenize_documents


def good_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{path}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents in the target mix of sources, some of them twice."""
    return take_mixture(docs)


def token_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token files, read back."""
    return tokenize_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("decontamination", clean_documents),
    ("source mixture", mixed_documents),
    ("token files", token_documents),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents, writing and rereading the result of each."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in STAGES:
        out = work_dir(spark, "corpus")
        stage(spark, docs, path).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
