"""Corpus jobs over a folder of tables: each runs one operator on a whole table
and returns a small, comparable record of its result per document."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.llm.byte_pairs import decode_ids, encode_texts
from crema.llm.chat import chat_examples, read_back
from crema.llm.conversation_repair import repair_conversations
from crema.llm.decontaminate import find_benchmark_passages
from crema.llm.exact_dedup import resolve_copies
from crema.llm.line_dedup import drop_repeated_lines
from crema.llm.mixing import mix_sources
from crema.llm.passages import drop_repeated_passages
from crema.llm.personal_data import KINDS, find_personal_data
from crema.llm.phrases import collocations
from crema.llm.quality import fit_quality_rules, quality_scores
from crema.llm.simhash import near_duplicates
from crema.llm.token_files import read_documents, write_token_files
from crema.sources.sinks import output_root


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat an earlier document's, and a digest of the rest."""
    kept = drop_repeated_lines(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def identical_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the copy of its text that stays, and how many copies there are."""
    return resolve_copies(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many of its words the training mix takes."""
    return mix_sources(_table(spark, source_dir, "documents")).drop("slots")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the first document of its near-duplicate group."""
    return near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: what its training examples hold, read back from their text."""
    as_text = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(chat_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(as_text, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repaired_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Per conversation of ``ids``: its faults, the edits that mend it, and a digest of the result."""
    line = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return (
        repair_conversations(turns, ids)
        .withColumn("repaired_sha256", F.sha2(F.array_join(line, "\n"), 256))
        .drop("repaired")
    )


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its place in new token files, and a checksum of the ids read back from them."""
    path = f"{output_root(spark)}/crema/token_files/{uuid.uuid4().hex}"
    write_token_files(_table(spark, source_dir, "documents"), path)
    return read_documents(spark, path)


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language: the phrases that hold together best, with the counts behind their scores."""
    return collocations(_table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: digests of its byte-pair ids and of the text decoded from them."""
    return decode_ids(encode_texts(_table(spark, source_dir, "documents"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many of its words lie in ten-word passages of benchmark items, and which items."""
    found = find_benchmark_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many bytes repeat passages of earlier documents, and a digest of the rest."""
    kept = drop_repeated_passages(_table(spark, source_dir, "documents"), min_bytes=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may learn from: a third of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its quality score and class, learned from the labels that are not held out."""
    docs, labels = (_table(spark, source_dir, name) for name in ("documents", "labels"))
    model = fit_quality_rules(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return quality_scores(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: confirmed personal data by kind, a digest of it, and all spans to redact."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    strict = F.filter("spans", lambda s: s["strict"])
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long")
    return find_personal_data(_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
