"""From raw documents to token records for training, in stages.

Each stage is a function of ``(spark, docs, sf_dir)`` that returns the documents
it lets pass, in their original columns; the last returns the index of the
records it wrote.  ``run`` applies them one after another, each result written
as Parquet and read again, so a stage that fails repeats alone.  Stages that read
texts in Python take them a thousand at a time, which bounds an executor's memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.common import limit_batches, read_documents
from quarry.llm.decontamination import drop_contaminated
from quarry.llm.mixing import take_mix
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.token_records import write_token_records
from quarry.llm.toxicity import drop_toxic, learn_toxicity
from quarry.operators.sinks import materialize
from quarry.session import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose clauses attack or threaten someone."""
    limit_batches(spark)
    return drop_toxic(docs, learn_toxicity(spark, docs, sf_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    limit_batches(spark)
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    limit_batches(spark)
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources share the words by weight; a document may come up to three times."""
    return take_mix(docs)


def token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as binary token records and return their index."""
    limit_batches(spark)
    return write_token_records(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("token_records", token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
