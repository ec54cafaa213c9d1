"""Key, width and foreign-key rules of the source system, as validation jobs.

Spark tables enforce no keys or lengths, so the rules run as DataFrame checks:
key rules are aggregations on the key, width rules are column expressions,
and foreign keys are anti joins from child rows to the parent's keys. The
parent side of each anti join is a distinct key list, unique per key, so a hot
child key (the kiosk employee, a bestseller) meets one parent row and adaptive
execution may split its partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from shelfmark.functions.text import too_long
from shelfmark.session import work_dir
from shelfmark.sources.schemas import FOREIGN_KEYS, LOAD_ORDER, TABLES, widths
from shelfmark.sources.sinks import write_table

REPORT_COLUMNS = ["table_name", "row_key", "rule", "column_name"]


def _parent_keys(parent: DataFrame, parent_col: str, child_col: str, flag: str) -> DataFrame:
    return (parent.where(F.col(parent_col).isNotNull())
            .select(F.col(parent_col).alias(child_col)).distinct()
            .withColumn(flag, F.lit(True)))


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values carried by two or more distinct rows.

    Only the keys of the whole table are counted; whole rows are compared for
    the keys that occur more than once.
    """
    return _repeated_keys(df.join(_repeated_keys(df, key), key, "left_semi").distinct(), key)


def _width_checks(table: str, schema: StructType | None = None) -> list[tuple[str, int]]:
    """The declared widths, with any width carried by ``schema``'s metadata
    (a widened column) taking precedence."""
    declared = {**widths(TABLES[table].schema), **(widths(schema) if schema else {})}
    return sorted(declared.items(), key=lambda kv: TABLES[table].columns.index(kv[0]))


def too_long_columns(table: str, schema: StructType | None = None) -> Column:
    """Array of the names of the row's text columns longer than their width."""
    checks = _width_checks(table, schema)
    return F.filter(F.array(*[F.when(too_long(c, w), F.lit(c)) for c, w in checks]),
                    lambda x: x.isNotNull())


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """(row_key, rule): a NULL key ('null_key', row_key NULL) per such row, and
    each key value carried by two or more distinct rows ('duplicate_key')."""
    nulls = df.where(F.col(key).isNull()).select(F.lit(None).cast("string").alias("row_key"),
                                                 F.lit("null_key").alias("rule"))
    dups = duplicate_keys(df, key).select(F.col(key).alias("row_key"),
                                          F.lit("duplicate_key").alias("rule"))
    return nulls.unionByName(dups)


def width_violations(df: DataFrame, table: str) -> DataFrame:
    """(row_key, column_name): each text value longer than its declared width."""
    key = TABLES[table].key
    return df.select(F.col(key).alias("row_key"),
                     F.explode(too_long_columns(table, df.schema)).alias("column_name"))


def orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, column_name): non-NULL foreign keys naming no parent,
    for every foreign key of the source system."""
    parts = []
    for fk in FOREIGN_KEYS:
        child = tables[fk.child]
        parent = _parent_keys(tables[fk.parent], fk.parent_col, fk.child_col, "_p")
        parts.append(child.where(F.col(fk.child_col).isNotNull())
                     .join(parent, fk.child_col, "left_anti")
                     .select(F.lit(fk.child).alias("table_name"),
                             F.col(TABLES[fk.child].key).alias("row_key"),
                             F.lit(fk.child_col).alias("column_name")))
    return _union(parts)


def blocked_changes(tables: dict[str, DataFrame], table: str, keys: DataFrame) -> DataFrame:
    """(key, child_table, child_column): parent keys about to be deleted or renamed
    that rows of a child table still name. ``keys`` has one column of key values."""
    parent_col = TABLES[table].key
    wanted = keys.select(F.col(keys.columns[0]).alias("key")).distinct()
    parts = []
    for fk in FOREIGN_KEYS:
        if fk.parent != table or fk.parent_col != parent_col:
            continue
        named = (tables[fk.child].where(F.col(fk.child_col).isNotNull())
                 .select(F.col(fk.child_col).alias("key")).distinct())
        parts.append(wanted.join(named, "key", "left_semi")
                     .select("key", F.lit(fk.child).alias("child_table"),
                             F.lit(fk.child_col).alias("child_column")))
    if not parts:
        return wanted.sparkSession.createDataFrame(
            [], "key string, child_table string, child_column string")
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_violations(df: DataFrame, table: str) -> DataFrame:
    """(row_key, rule, column_name) of the rules a single row can break, found
    in one pass: a NULL key ('null_key') and text over its width ('too_long')."""
    key = TABLES[table].key
    issues = [F.when(F.col(key).isNull(), F.struct(F.lit("null_key").alias("rule"),
                                                  F.lit(None).cast("string").alias("column_name")))]
    issues += [F.when(too_long(c, w), F.struct(F.lit("too_long").alias("rule"),
                                               F.lit(c).alias("column_name")))
               for c, w in _width_checks(table, df.schema)]
    found = F.filter(F.array(*issues), lambda x: x.isNotNull())
    return (df.select(F.col(key).alias("row_key"), F.explode(found).alias("_i"))
            .select("row_key", "_i.rule", "_i.column_name"))


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of the stored rows, each rule checked on its own.

    Output (table_name, row_key, rule, column_name), distinct rows. Each table
    is scanned once for its row rules and once for duplicate keys; each
    foreign key is one anti join.
    """
    parts: list[DataFrame] = []
    for name in LOAD_ORDER:
        df = tables[name]
        parts.append(row_violations(df, name).select(F.lit(name).alias("table_name"), "*"))
        parts.append(duplicate_keys(df, TABLES[name].key).select(
            F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_key"),
            F.lit("duplicate_key").alias("rule"), F.lit(None).cast("string").alias("column_name")))
    parts.append(orphans(tables).select("table_name", "row_key", F.lit("orphan").alias("rule"),
                                        "column_name"))
    return _union(parts).distinct()


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` written to the working folder and read back, so that Spark knows how many there are."""
    path = work_dir(rows.sparkSession, "offending_rows")
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def flag_rejections(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of one table with a ``reason`` column: the first failing rule
    (null_key, duplicate_key, too_long, orphan) or NULL when the row is accepted.

    ``parents`` holds the accepted rows of the tables this one refers to; a
    foreign key whose parent table is absent from it is not checked.

    Only rows without a key or with a repeated one can be copies of each other,
    so only these are compared as whole rows. They and the keys that name no
    parent are few as a rule; they are written down first, and then Spark
    broadcasts the keys and leaves all other rows where they are.
    """
    key = TABLES[table].key
    repeated = _written(_repeated_keys(df, key))
    several = _written(df.join(repeated, key, "left_semi").select(*df.columns)
                       .unionAll(df.where(F.col(key).isNull())).distinct())
    once = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti").select(*df.columns)
    dups = _written(_repeated_keys(several, key)).withColumn("_dup", F.lit(True))
    flagged = once.unionAll(several).join(dups, key, "left")
    orphan = F.lit(False)
    for i, fk in enumerate(fk for fk in FOREIGN_KEYS
                           if fk.child == table and fk.enforced and fk.parent in parents):
        named = df.where(F.col(fk.child_col).isNotNull()).select(fk.child_col).distinct()
        known = parents[fk.parent].select(F.col(fk.parent_col).alias(fk.child_col))
        missing = _written(named.join(known, fk.child_col, "left_anti")).withColumn(f"_m{i}", F.lit(True))
        flagged = flagged.join(missing, fk.child_col, "left")
        orphan = orphan | F.col(f"_m{i}").isNotNull()
    long_text = F.lit(False)
    for c, w in _width_checks(table, df.schema):
        long_text = long_text | too_long(c, w)
    reason = (F.when(F.col(key).isNull(), "null_key")
              .when(F.col("_dup").isNotNull(), "duplicate_key")
              .when(long_text, "too_long")
              .when(orphan, "orphan"))
    return flagged.withColumn("reason", reason).select(*TABLES[table].columns, "reason")


@dataclass
class ScreenResult:
    flagged: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.flagged.where(F.col("accepted")).drop("accepted", "reason")

    @property
    def rejected(self) -> DataFrame:
        return self.flagged.where(~F.col("accepted"))


def screen_rows(candidates: DataFrame, child_col: str, parent: DataFrame,
                parent_col: str) -> ScreenResult:
    """Checks a batch of candidate rows against a parent table before loading.

    Each distinct candidate is accepted when its foreign key is NULL or names an
    existing parent key, and otherwise rejected with reason 'orphan'.
    """
    named = candidates.select(child_col).where(F.col(child_col).isNotNull()).distinct()
    # Only parent keys that some candidate names are looked up, so the parent
    # table is scanned and filtered rather than reduced to all its keys.
    keys = (parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias(child_col))
            .join(named, child_col, "left_semi").distinct().withColumn("_p", F.lit(True)))
    flagged = (candidates.dropDuplicates().join(keys, child_col, "left")
               .withColumn("accepted", F.col(child_col).isNull() | F.col("_p").isNotNull())
               .withColumn("reason", F.when(F.col("accepted"), "ok").otherwise("orphan"))
               .drop("_p"))
    return ScreenResult(flagged.select(*candidates.columns, "accepted", "reason"))


def screen_returns(returns: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per distinct candidate return: return_id, issued_id, accepted, reason."""
    return screen_rows(returns, "issued_id", loans, "issued_id").flagged.select(
        "return_id", "issued_id", "accepted", "reason")
