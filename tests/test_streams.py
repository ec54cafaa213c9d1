"""Streaming jobs: results equal the batch jobs, including across stops and restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmark.operators import circulation
from shelfmark.sources.tables import Library, read_table
from shelfmark.streaming import members, requests


def split_log(spark, root, name, folder, parts):
    """Writes a log as ``parts`` files split by seq order, returning their paths."""
    df = read_table(spark, root, name)
    key = "seq" if "seq" in df.columns else "change_id"
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part-{p:03d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, parts, dest, upto):
    """Copies parts not yet staged, up to ``upto``, into ``dest``; returns the glob
    a stream reads them through (one folder per part)."""
    for i, path in enumerate(parts[:upto]):
        target = f"{dest}/p{i:03d}"
        if not os.path.exists(target):
            spark.read.parquet(path).coalesce(1).write.parquet(target)
    return f"{dest}/p*"


def test_request_stream_matches_batch_across_restarts(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    issue_parts = split_log(spark, root, "issue_requests", f"{scratch}/ip", 5)
    return_parts = split_log(spark, root, "return_requests", f"{scratch}/rp", 3)
    isrc, rsrc, out = f"{scratch}/is", f"{scratch}/rs", f"{scratch}/out"
    # Compacting every second micro-batch exercises reads through snapshots.
    requests.run_request_stream(spark, _stage(spark, issue_parts, isrc, 2),
                                _stage(spark, return_parts, rsrc, 1), root, out,
                                max_files_per_trigger=1, logs_complete=False, compact_every=2)
    state = requests.run_request_stream(spark, _stage(spark, issue_parts, isrc, 5),
                                        _stage(spark, return_parts, rsrc, 3), root, out,
                                        max_files_per_trigger=1, compact_every=2)
    assert state.latest_snapshot_before(10 ** 9) is not None
    lib = Library.read(spark, root)
    batch = circulation.apply_requests(lib, read_table(spark, root, "issue_requests"),
                                       read_table(spark, root, "return_requests"))
    got = sorted(tuple(r) for r in state.outcomes().collect())
    want = sorted(tuple(r) for r in batch.outcomes.collect())
    assert got == want
    folder = state.write_current()
    written = {name: spark.read.parquet(f"{folder}/{name}").count()
               for name in ("issued_status", "return_status", "books")}
    assert written == {"issued_status": batch.loans.count(), "return_status": batch.returns.count(),
                       "books": batch.books.count()}
    current = state.current()
    assert sorted(map(tuple, current.books.collect())) == sorted(map(tuple, batch.books.collect()))
    assert current.loans.count() == batch.loans.count()
    assert current.returns.count() == batch.returns.count()


def _grow(spark, source, root, name, low, high):
    """Appends the requests with low < seq <= high to a log under ``root``."""
    rows = read_table(spark, source, name).where((F.col("seq") > low) & (F.col("seq") <= high))
    rows.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
