"""The member change log applied to the members table as a stream.

Per member, the change that counts is the last by (changed_at, change_id)
that is not a blocked delete. "Last" is a maximum, so it can be merged batch
by batch in any arrival order: a late change older than one already applied
loses the comparison and changes nothing.

Each micro-batch N writes version N + 1 of two snapshots under ``out``: the
per-member last change (the stream's state) and the members table derived
from it. A batch reads only the version before its own and overwrites only
its own, so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfmark.operators import changes
from shelfmark.sources.schemas import MEMBER_CHANGES, MEMBERS
from shelfmark.sources.tables import read_table

STATE_COLUMNS = ["member_id", "op", "member_name", "member_address", "reg_date",
                 "changed_at", "change_id"]
STATE_SCHEMA = StructType([MEMBER_CHANGES.schema[c] for c in STATE_COLUMNS])


def merge_latest(previous: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per member, the later of the two last changes by (changed_at, change_id)."""
    both = previous.select(*STATE_COLUMNS).unionByName(incoming.select(*STATE_COLUMNS))
    last = F.max_by(F.struct(*STATE_COLUMNS), F.struct("changed_at", "change_id"))
    return both.groupBy("member_id").agg(last.alias("_l")).select(
        *[F.col(f"_l.{c}").alias(c) for c in STATE_COLUMNS])


class MemberStream:
    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.root, self.out = spark, root, out.rstrip("/")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        full = StructType(list(schema.fields) + [StructField("version", IntegerType())])
        return self.spark.read.schema(full).parquet(f"{self.out}/{name}")

    def latest_version(self) -> int:
        try:
            row = self._read("members", MEMBERS.schema).agg(F.max("version").alias("v")).collect()[0]
        except AnalysisException:
            return 0
        return int(row["v"]) if row["v"] is not None else 0

    def state_at(self, version: int) -> DataFrame:
        if version == 0:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self._read("state", STATE_SCHEMA).where(F.col("version") == version).drop("version")

    def members_at(self, version: int) -> DataFrame:
        if version == 0:
            return read_table(self.spark, self.root, "members")
        return self._read("members", MEMBERS.schema).where(F.col("version") == version).drop("version")

    def save_borrowers(self) -> None:
        """Writes the members some stored loan names, once per run, so that a
        micro-batch checks its deletes against this list instead of scanning
        the loans table."""
        loans = read_table(self.spark, self.root, "issued_status")
        (loans.where(F.col("issued_member_id").isNotNull()).select("issued_member_id").distinct()
         .write.mode("overwrite").parquet(f"{self.out}/borrowers"))

    def apply(self, version: int, batch: DataFrame) -> None:
        borrowers = self.spark.read.parquet(f"{self.out}/borrowers")
        incoming = changes.latest_effective_changes(changes.normalized_changes(batch), borrowers)
        state = merge_latest(self.state_at(version - 1), incoming)
        state.write.mode("overwrite").parquet(f"{self.out}/state/version={version}")
        state = self.state_at(version)
        members = changes.merge_member_changes(read_table(self.spark, self.root, "members"), state)
        members.write.mode("overwrite").parquet(f"{self.out}/members/version={version}")


def run_member_stream(spark: SparkSession, source: str, root: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes everything available in the change log (restartable from ``out``)
    and returns the current members table."""
    stream = MemberStream(spark, root, out)
    stream.save_borrowers()
    reader = spark.readStream.schema(MEMBER_CHANGES.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        stream.apply(batch_id + 1, batch)

    query = (reader.parquet(source).writeStream.foreachBatch(step)
             .option("checkpointLocation", f"{stream.out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.members_at(stream.latest_version())
