"""Reading the library's tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; nothing is inferred."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(root, name))


@dataclass(frozen=True)
class Library:
    """The six base tables, as DataFrames. Jobs take this bundle so that
    tests and callers can swap any table for a changed or invented one."""

    branch: DataFrame
    employees: DataFrame
    members: DataFrame
    books: DataFrame
    loans: DataFrame      # issued_status
    returns: DataFrame    # return_status

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Library":
        return cls(branch=read_table(spark, root, "branch"),
                   employees=read_table(spark, root, "employees"),
                   members=read_table(spark, root, "members"),
                   books=read_table(spark, root, "books"),
                   loans=read_table(spark, root, "issued_status"),
                   returns=read_table(spark, root, "return_status"))

    def replace(self, **changes: DataFrame) -> "Library":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Library(**values)

    def register_views(self, prefix: str = "") -> None:
        """Registers the six tables as temporary views under their source-system
        names (with an optional prefix), for ad hoc Spark SQL."""
        for name, df in self.by_table_name().items():
            df.createOrReplaceTempView(f"{prefix}{name}")

    def by_table_name(self) -> dict[str, DataFrame]:
        return {"branch": self.branch, "employees": self.employees, "members": self.members,
                "books": self.books, "issued_status": self.loans, "return_status": self.returns}


def stream_path(root: str, name: str) -> str:
    """A path a file stream source accepts for a table.

    File stream sources need a folder or a glob; a glob on the table's name
    matches both a single-file table and a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
