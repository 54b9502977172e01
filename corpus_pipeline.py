"""From raw documents to token files: what a training run reads.

Each stage gets the documents that the one before kept. Run it with
``run(spark, folder)``, where the folder holds the tables ``documents``,
``labels`` (doc_id, quality) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.llm.corpus_jobs import is_held_out
from crema.llm.decontaminate import without_benchmark_passages
from crema.llm.mixing import mixed_documents
from crema.llm.quality import fit_quality_rules, good_documents
from crema.llm.simhash import one_of_each_group
from crema.llm.token_files import read_documents, write_token_files
from crema.sources.sinks import output_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules, learned from the labels, reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return good_documents(docs, fit_quality_rules(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return one_of_each_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word passage with a benchmark item, be it with one word changed, added or missing."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its share of the mix."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; return where each document's ids stand in them."""
    path = f"{output_root(spark)}/crema/token_files/{uuid.uuid4().hex}"
    write_token_files(docs, path)
    return read_documents(spark, path)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is kept as Parquet."""
    folder = f"{output_root(spark)}/crema/pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
