"""From raw documents to token files: the stages of a training-data pipeline.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last one writes token files and returns
their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.decontaminate import drop_contaminated
from tidepool.llm.language_id import keep_identified
from tidepool.llm.mixing import mix_documents
from tidepool.llm.near_duplicates import drop_near_duplicates
from tidepool.llm.tables import store
from tidepool.llm.token_files import tokenize_documents
from tidepool.session import run_folder


def identify(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose texts share four fifths of their shingles or more."""
    return drop_near_duplicates(docs, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that quote the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw sources by their mixing weights; over-weighted documents repeat."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write token files and return where each document lies in them."""
    return tokenize_documents(docs)


STAGES = [
    ("language identification", identify),
    ("near-duplicate removal", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table, each from the written result of the last."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, base_dir), f"{folder}/{i}")
    return docs
