"""Checkout and return processing over the request logs read as streams.

Both logs are read with Structured Streaming and unioned; each micro-batch is
handed to ``foreachBatch``, which applies the requests with the batch job in
``shelfmark.operators.circulation`` on top of the state left by earlier
batches.

State lives in Parquet tables under ``out``, one partition per *version*:
stream batch N writes version 2N + 2 and a flush after batch N writes version
2N + 3 (version 0 is the empty start). A version holds only what that step
added (new loans, new returns, status changes, used request ids, the outcomes)
plus small snapshots (the held-back requests and the highest seq seen per log).
A marker in ``versions``, written last, makes it count. A step reads batch
versions below its own and overwrites only its own partitions, so a step that is
repeated after a failure rewrites the same rows: no request is lost or applied
twice.

Order across the two logs: each log arrives in seq order, but one may run
ahead of the other. A step applies only requests up to the smaller of the two
logs' highest seq seen so far and holds the rest back. A run told that both
logs are complete (``logs_complete``) ends with a flush that applies what is
still held. A flush is provisional: it belongs to the results only until the
next batch, which ignores it and takes the held requests again. So if more files
arrive after all, requests still apply in seq order.

Compaction: every ``compact_every`` batch steps, the step first writes a
snapshot of the accumulated loans, returns, used ids and last statuses
(everything below its version), so later steps read the latest snapshot plus
the few versions after it rather than every version since the start. A
snapshot counts only once its marker is written, and rewriting it after a
replay gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shelfmark.operators import circulation
from shelfmark.sources.schemas import BOOKS, ISSUE_REQUESTS, ISSUED_STATUS, RETURN_REQUESTS, RETURN_STATUS
from shelfmark.sources.tables import Library

REQUEST_COLUMNS = ["kind", "seq", "received_at", "requested_at", "issued_id", "return_id",
                   "member_id", "isbn", "emp_id"]

_V = StructField("version", IntegerType())


def _with_version(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [_V])


REQUEST_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("seq", LongType()),
    ISSUE_REQUESTS.schema["received_at"], ISSUE_REQUESTS.schema["requested_at"],
    StructField("issued_id", StringType()), StructField("return_id", StringType()),
    StructField("member_id", StringType()), StructField("isbn", StringType()),
    StructField("emp_id", StringType())])
STATUS_SCHEMA = StructType([StructField("isbn", StringType()), StructField("status", StringType()),
                            StructField("seq", LongType())])
USED_SCHEMA = StructType([StructField("kind", StringType()), StructField("id", StringType())])
PROGRESS_SCHEMA = StructType([StructField("kind", StringType()), StructField("max_seq", LongType())])
MARKER_SCHEMA = StructType([StructField("step", StringType())])
OUTCOME_SCHEMA = StructType([StructField("seq", LongType()), StructField("kind", StringType()),
                             StructField("request_id", StringType()),
                             StructField("issued_id", StringType()),
                             StructField("outcome", StringType())])

TABLE_SCHEMAS = {
    "new_loans": ISSUED_STATUS.schema, "new_returns": RETURN_STATUS.schema,
    "status_changes": STATUS_SCHEMA, "used_ids": USED_SCHEMA, "pending": REQUEST_SCHEMA,
    "progress": PROGRESS_SCHEMA, "outcomes": OUTCOME_SCHEMA, "versions": MARKER_SCHEMA,
}


# The tables whose rows accumulate into the current state.
COMPACTED = ("new_loans", "new_returns", "status_changes", "used_ids")


def as_requests(issues: DataFrame, returns_req: DataFrame) -> DataFrame:
    """Both request logs in one shape, with a kind column."""
    i = issues.select(F.lit("checkout").alias("kind"), "seq", "received_at", "requested_at",
                      "issued_id", F.lit(None).cast("string").alias("return_id"), "member_id",
                      "isbn", "emp_id")
    r = returns_req.select(F.lit("return").alias("kind"), "seq", "received_at", "requested_at",
                           "issued_id", "return_id", F.lit(None).cast("string").alias("member_id"),
                           F.lit(None).cast("string").alias("isbn"),
                           F.lit(None).cast("string").alias("emp_id"))
    return i.unionByName(r)


class RequestState:
    """The versioned state tables of one request stream under ``out``."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.root, self.out = spark, root, out.rstrip("/")

    def path(self, table: str, version: int | None = None) -> str:
        base = f"{self.out}/{table}"
        return base if version is None else f"{base}/version={version}"

    def write(self, table: str, version: int, df: DataFrame) -> None:
        df.select(*TABLE_SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(
            self.path(table, version))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_with_version(TABLE_SCHEMAS[table])).parquet(self.path(table))

    def _versions_before(self, table: str, version: int) -> DataFrame:
        """Rows that batches below ``version`` added to ``table``, with their version:
        the latest snapshot (rows given the version just below it) plus later batches."""
        snap = self.latest_snapshot_before(version)
        deltas = self.read(table).where((F.col("version") < version) & (F.col("version") % 2 == 0))
        if snap is None:
            return deltas
        folded = (self.spark.read.schema(TABLE_SCHEMAS[table])
                  .parquet(f"{self.out}/snapshots/{table}/version={snap}")
                  .withColumn("version", F.lit(snap - 1)))
        return folded.unionByName(deltas.where(F.col("version") >= snap))

    def before(self, table: str, version: int) -> DataFrame:
        return self._versions_before(table, version).drop("version")

    def latest_snapshot_before(self, version: int) -> int | None:
        try:
            row = (self.spark.read.schema(_with_version(MARKER_SCHEMA))
                   .parquet(f"{self.out}/snapshots/done").where(F.col("version") < version)
                   .agg(F.max("version").alias("v")).collect()[0])
        except AnalysisException:
            return None
        return None if row["v"] is None else int(row["v"])

    def compact(self, version: int) -> None:
        """Writes the accumulated state below ``version`` as one snapshot."""
        for table in COMPACTED:
            rows = self._versions_before(table, version)
            if table == "status_changes":
                rows = (rows.groupBy("isbn")
                        .agg(F.max_by(F.struct("status", "seq"), F.struct("version", "seq")).alias("_l"))
                        .select("isbn", "_l.status", "_l.seq"))
            (rows.select(*TABLE_SCHEMAS[table].fieldNames()).write.mode("overwrite")
             .parquet(f"{self.out}/snapshots/{table}/version={version}"))
        (self.spark.createDataFrame([("snapshot",)], MARKER_SCHEMA).write.mode("overwrite")
         .parquet(f"{self.out}/snapshots/done/version={version}"))

    def initialize(self) -> None:
        """Writes the empty version 0 of every table, unless a run already did."""
        try:
            if self.read("versions").where(F.col("version") == 0).count() > 0:
                return
        except AnalysisException:
            pass
        for name, schema in TABLE_SCHEMAS.items():
            if name != "versions":
                self.write(name, 0, self.spark.createDataFrame([], schema))
        self.write("versions", 0, self.spark.createDataFrame([("start",)], MARKER_SCHEMA))

    def latest_batch(self, version: int | None = None) -> int:
        """The last finished batch, or the last one below ``version``."""
        done = self.read("versions").where(F.col("version") % 2 == 0)
        if version is not None:
            done = done.where(F.col("version") < version)
        return int(done.agg(F.max("version").alias("v")).collect()[0]["v"])

    def latest(self) -> int:
        """The version that results stand at: the last finished batch, or the flush after it."""
        flush = self.latest_batch() + 1
        return flush if self.read("versions").where(F.col("version") == flush).count() else flush - 1

    def _results(self, table: str) -> DataFrame:
        """All rows of ``table`` that count now, with their version."""
        version = self.latest()
        rows = self._versions_before(table, version + 1)
        if version % 2 == 0:
            return rows
        return rows.unionByName(self.read(table).where(F.col("version") == version))

    def _library(self, rows: Callable[[str], DataFrame]) -> Library:
        """The base tables with the changes that ``rows`` gives per state table."""
        base = Library.read(self.spark, self.root)
        loans = base.loans.unionByName(rows("new_loans").drop("version"))
        returns = base.returns.unionByName(rows("new_returns").drop("version"))
        last = (rows("status_changes")
                .groupBy("isbn").agg(F.max_by("status", F.struct("version", "seq")).alias("_s")))
        books = (base.books.join(last, "isbn", "left")
                 .withColumn("status", F.coalesce("_s", "status")).select(*BOOKS.columns))
        return base.replace(loans=loans, returns=returns, books=books)

    def library(self, version: int) -> Library:
        """The base tables with every change of batches below ``version`` applied."""
        return self._library(lambda table: self._versions_before(table, version))

    def apply(self, version: int, arrived: DataFrame | None, flush: bool,
              rows_per_bucket: int = 1_000_000) -> None:
        """One step: apply what is ready among held-back and newly arrived requests."""
        spark = self.spark
        prev = self.latest_batch(version)
        held = self.read("pending").where(F.col("version") == prev).drop("version")
        if arrived is not None:
            inbox = f"{self.out}/inbox/version={version}"
            held.unionByName(arrived.select(*REQUEST_COLUMNS)).write.mode("overwrite").parquet(inbox)
            pool = spark.read.schema(REQUEST_SCHEMA).parquet(inbox)
        else:
            pool = held
        seen = (self.read("progress").where(F.col("version") == prev).drop("version")
                .unionByName(pool.groupBy("kind").agg(F.max("seq").alias("max_seq")))
                .groupBy("kind").agg(F.max("max_seq").alias("max_seq")))
        marks = {r["kind"]: r["max_seq"] for r in seen.collect()}
        if flush:
            ready_cond = F.lit(True)
        elif "checkout" in marks and "return" in marks:
            ready_cond = F.col("seq") <= F.lit(min(marks["checkout"], marks["return"]))
        else:
            ready_cond = F.lit(False)
        ready = pool.where(ready_cond)
        used = self.before("used_ids", version)
        result = circulation.apply_requests(
            self.library(version),
            ready.where(F.col("kind") == "checkout").select(*ISSUE_REQUESTS.columns),
            ready.where(F.col("kind") == "return").select(*RETURN_REQUESTS.columns),
            rows_per_bucket=rows_per_bucket,
            used_issue_ids=used.where(F.col("kind") == "checkout").select(
                F.col("id").alias("issued_id")),
            used_return_ids=used.where(F.col("kind") == "return").select(
                F.col("id").alias("return_id")))
        self.write("outcomes", version, result.outcomes)
        self.write("new_loans", version, result.new_loans)
        self.write("new_returns", version, result.new_returns)
        self.write("status_changes", version, result.status_writes)
        self.write("used_ids", version, ready.select(
            "kind", F.when(F.col("kind") == "checkout", F.col("issued_id"))
            .otherwise(F.col("return_id")).alias("id")).where(F.col("id").isNotNull()))
        self.write("pending", version, pool.where(~ready_cond))
        self.write("progress", version, seen)
        self.write("versions", version, spark.createDataFrame(
            [("flush" if flush else "batch",)], MARKER_SCHEMA))

    def outcomes(self) -> DataFrame:
        version = self.latest()
        batches = (F.col("version") % 2 == 0) & (F.col("version") <= version)
        return self.read("outcomes").where(batches | (F.col("version") == version)).drop("version")

    def current(self) -> Library:
        """The base tables with every change that counts now applied."""
        return self._library(self._results)

    def write_current(self) -> str:
        """Writes the current loans, returns and books under ``current/version=N``
        (N the latest step) and returns that folder."""
        folder = f"{self.out}/current/version={self.latest()}"
        lib = self.current()
        for name, df in (("issued_status", lib.loans), ("return_status", lib.returns),
                         ("books", lib.books)):
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return folder


def run_request_stream(spark: SparkSession, issue_source: str, return_source: str, root: str,
                       out: str, max_files_per_trigger: int | None = None,
                       rows_per_bucket: int = 1_000_000,
                       logs_complete: bool = True, compact_every: int = 50) -> RequestState:
    """Consumes everything available in both logs (restartable from ``out``).

    ``issue_source`` / ``return_source`` are paths or globs of the logs' Parquet
    files; ``root`` holds the stored base tables. With ``logs_complete`` the run
    ends by applying the requests still held back, provisionally: should more files
    arrive, a later run takes them again in order. Every ``compact_every`` micro-batches the state is compacted
    into a snapshot (0 turns compaction off).
    """
    state = RequestState(spark, root, out)
    state.initialize()

    def reader(schema: StructType, path: str) -> DataFrame:
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)

    stream = as_requests(reader(ISSUE_REQUESTS.schema, issue_source),
                         reader(RETURN_REQUESTS.schema, return_source))

    def step(batch: DataFrame, batch_id: int) -> None:
        version = 2 * batch_id + 2
        if compact_every and (batch_id + 1) % compact_every == 0:
            state.compact(version)
        state.apply(version, batch, flush=False, rows_per_bucket=rows_per_bucket)

    query = (stream.writeStream.foreachBatch(step)
             .option("checkpointLocation", f"{state.out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = state.latest()
    if logs_complete and latest % 2 == 0:
        state.apply(latest + 1, None, flush=True, rows_per_bucket=rows_per_bucket)
    state.write_current()
    return state
