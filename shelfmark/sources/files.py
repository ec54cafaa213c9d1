"""Delimited-file loading and table creation with the declared schemas.

CSV files are read with every column as text, so nothing is inferred (a phone
number keeps its leading ``+``) and a bad value is reported rather than
silently turned into NULL. Each column is then converted with ``try_cast`` to
its declared type; a row where a non-empty value does not convert is
rejected with the column that failed. ``write_csv`` writes files in the same form.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField

from shelfmark.sources.schemas import TABLES

# Header names in delivered files that differ from the table's column names.
RENAMES = {"books": {"rental_price": "rental"}}


@dataclass
class LoadResult:
    rows: DataFrame      # the table's columns with declared types
    rejects: DataFrame   # the raw text columns plus bad_columns (array of names)


def _convert(raw: str, field: StructField):
    text = F.col(raw)
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, IntegerType):
        # Integer columns may arrive as decimals ("52000.00"): go through decimal.
        return F.expr(f"try_cast(try_cast(`{raw}` AS DECIMAL(38, 6)) AS INT)")
    if isinstance(field.dataType, DateType):
        # A cast alone would also take years, single digits and times.
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.expr(f"try_cast(`{raw}` AS DATE)"))
    return F.expr(f"try_cast(`{raw}` AS {field.dataType.simpleString()})")


def load_csv(spark: SparkSession, path: str, name: str, sep: str = ",", multi_line: bool = False) -> LoadResult:
    """Loads a quoted CSV file, or a folder of them, with headers into table ``name``'s schema.

    The bare word NULL is a missing value. Dates are YYYY-MM-DD. Rows whose
    values do not convert to the declared types are returned in ``rejects``.
    With ``multi_line`` texts may hold line breaks; each file is then read by one
    task, so large tables should come in several files.
    """
    spec = TABLES[name]
    renames = RENAMES.get(name, {})
    raw = (spark.read.option("header", True).option("nullValue", "NULL").option("quote", '"')
           .option("escape", '"').option("sep", sep).option("inferSchema", False)
           .option("multiLine", multi_line).csv(path))
    raw = raw.select(*[F.col(c).alias(renames.get(c, c)) for c in raw.columns])
    missing = [c for c in spec.columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing} of table {name}")
    typed = raw.select(*[F.col(c).alias(f"_raw_{c}") for c in spec.columns])
    converted = [_convert(f"_raw_{f.name}", f).alias(f.name) for f in spec.schema.fields]
    failed = [F.when(F.col(f"_raw_{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name))
              for f in spec.schema.fields]
    checked = (typed.select("*", *converted)
               .withColumn("bad_columns", F.filter(F.array(*failed), lambda x: x.isNotNull())))
    rows = (checked.where(F.size("bad_columns") == 0)
            .select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
                      for f in spec.schema.fields]))
    rejects = checked.where(F.size("bad_columns") > 0).select(
        *[F.col(f"_raw_{c}").alias(c) for c in spec.columns], "bad_columns")
    return LoadResult(rows=rows, rejects=rejects)


def as_delivered(df: DataFrame, name: str) -> DataFrame:
    """Table ``name`` as texts, the way the source system writes them: amounts with two decimals, its own headings."""
    renames = {column: heading for heading, column in RENAMES.get(name, {}).items()}
    amount = (IntegerType, DoubleType)
    return df.select(*[(F.col(f.name).cast("decimal(38,2)") if isinstance(f.dataType, amount) else F.col(f.name))
                       .cast("string").alias(renames.get(f.name, f.name)) for f in TABLES[name].schema.fields])


def write_csv(texts: DataFrame, path: str) -> None:
    """Writes text columns as CSV files with a header each: values quoted, quotes doubled, NULL as the bare word."""
    quoted = [F.coalesce(F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')), F.lit("NULL"))
              for c in texts.columns]
    header = pd.DataFrame({"line": [",".join(texts.columns)]})
    if texts.isEmpty():  # an empty table may have no tasks to write a header
        texts.sparkSession.createDataFrame(header).write.mode("errorifexists").text(path)
        return

    def with_header(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield header
        yield from frames

    lines = texts.select(F.concat_ws(",", *quoted).alias("line"))
    lines.mapInPandas(with_header, "line string").write.mode("errorifexists").text(path)


def with_widths(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """``df`` with these declared maximum lengths."""
    for column, width in widths.items():
        df = df.withMetadata(column, {**(df.schema[column].metadata or {}), "max_length": width})
    return df


def create_table(spark: SparkSession, path: str, name: str, replace: bool = False) -> DataFrame:
    """Writes an empty table with ``name``'s declared schema at ``path``.

    With ``replace`` an existing table at that path is replaced; otherwise an
    existing one is an error.
    """
    empty = spark.createDataFrame([], TABLES[name].schema)
    empty.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return spark.read.schema(TABLES[name].schema).parquet(path)


def widen_column(df: DataFrame, column: str, width: int) -> DataFrame:
    """Raises a text column's declared maximum length (its ``max_length`` metadata)."""
    field = df.schema[column]
    if not isinstance(field.dataType, StringType):
        raise TypeError(f"{column} is not a text column")
    current = (field.metadata or {}).get("max_length")
    if current is not None and width < current:
        raise ValueError(f"{column} is {current} wide; widening cannot narrow it to {width}")
    return df.withMetadata(column, {**(field.metadata or {}), "max_length": width})
