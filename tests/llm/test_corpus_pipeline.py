"""The whole pipeline on tables with NULLs, repeated rows and further columns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_end_in_token_files(spark, odd_dir, workdir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    # Columns made up for the test, named like some that the stages use themselves.
    extra = docs.withColumn("times", F.lit(7)).withColumn("n_tokens", F.lit("x"))
    extra.unionByName(extra.limit(20)).write.parquet(f"{workdir}/documents.parquet")
    for name in ("labels", "benchmark"):
        os.symlink(f"{odd_dir}/{name}.parquet", f"{workdir}/{name}.parquet")
    current, sizes = spark.read.parquet(f"{workdir}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, current, workdir)
        if name != "token files":
            assert result.columns == extra.columns, name
        result.write.parquet(f"{workdir}/{number}")
        current = spark.read.parquet(f"{workdir}/{number}")
        sizes.append(current.count())
    good, single, clean, mixed, written = sizes
    assert good >= single >= clean > 0 and mixed == written > 0
    ends = sorted((r.start, r.n_tokens) for r in current.collect())
    assert all(a + n == b for (a, n), (b, _) in zip(ends, ends[1:])) and ends[0][0] == 0
