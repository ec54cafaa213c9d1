"""The chain of branch managers above each employee.

Each employee has at most one next link: the manager of the employee's
branch, when that manager is an existing employee. Following the links from
every employee at once is a walk in a functional graph, done here by pointer
doubling: level k maps each node to the node 2^k links ahead, so log2(n)
self-joins answer walks of any length, and every level is checkpointed so
the plans stay small.

Only managers can appear after the first link, so the doubling runs on the
manager nodes; every other employee takes one more join. A chain stops at a
node without a next link, or before a node it already holds. In the second
case the walk has entered a cycle: the chain is the path to the cycle's
entry plus the whole cycle, and it ends at the entry's predecessor on the
cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import ensure_checkpoint_dir

RESULT_COLUMNS = ["emp_id", "top_manager_id", "depth", "ends_in_cycle"]


def next_links(employees: DataFrame, branch: DataFrame) -> DataFrame:
    """(emp_id, next_id): the employee's branch manager if that is an existing employee."""
    staff = employees.where(F.col("emp_id").isNotNull()).select("emp_id", "branch_id")
    managers = (branch.where(F.col("branch_id").isNotNull())
                .select("branch_id", F.col("manager_id").alias("_mgr")))
    known = employees.where(F.col("emp_id").isNotNull()).select(F.col("emp_id").alias("_mgr"),
                                                                F.lit(True).alias("_known"))
    return (staff.join(managers, "branch_id", "left").join(known, "_mgr", "left")
            .select("emp_id", F.when(F.col("_known"), F.col("_mgr")).alias("next_id")))


def _jump(level: DataFrame) -> DataFrame:
    """Composes a level with itself: 2^k links become 2^(k+1)."""
    ahead = level.select(F.col("x").alias("y"), F.col("y").alias("y2"), F.col("s").alias("s2"))
    return (level.join(ahead, "y").select("x", F.col("y2").alias("y"),
                                          (F.col("s") + F.col("s2")).alias("s"))
            .checkpoint())


def manager_chains(links: DataFrame) -> DataFrame:
    """Chain results for the nodes some employee links to (the managers)."""
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    managers = links.where(F.col("next_id").isNotNull()).select(F.col("next_id").alias("x")).distinct()
    nodes = (managers.join(links.select(F.col("emp_id").alias("x"), F.col("next_id").alias("f")),
                           "x", "left")
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "emp_id string, top_manager_id string, depth int, "
                                         "ends_in_cycle boolean")
    rounds = max(1, math.ceil(math.log2(n + 1)))
    # Level 0: one link, and a node without a next link points at itself
    # having taken no step, so walks stop there.
    levels = [nodes.select("x", F.coalesce("f", "x").alias("y"),
                           F.when(F.col("f").isNotNull(), 1).otherwise(0).alias("s")).checkpoint()]
    for _ in range(rounds):
        levels.append(_jump(levels[-1]))
    final = levels[-1]
    stops = nodes.select(F.col("x").alias("y"), F.col("f").isNull().alias("y_stops"))
    ends = final.join(stops, "y")

    # Walks that reach a node without a next link.
    to_end = ends.where("y_stops").select(F.col("x").alias("emp_id"),
                                          F.col("y").alias("top_manager_id"),
                                          F.col("s").cast("int").alias("depth"),
                                          F.lit(False).alias("ends_in_cycle"))

    # Walks that enter a cycle: after 2^rounds >= n links they are on it.
    cyclic = ends.where(~F.col("y_stops")).select("x")
    on_cycle = (ends.where(~F.col("y_stops")).select(F.col("y").alias("z")).distinct()
                .checkpoint())
    label = on_cycle.select("z", F.col("z").alias("rep"))
    for level in levels[:-1]:
        ahead = level.select(F.col("x").alias("z"), F.col("y").alias("z2"))
        moved = label.join(ahead, "z").join(
            label.select(F.col("z").alias("z2"), F.col("rep").alias("rep2")), "z2")
        label = moved.select("z", F.least("rep", "rep2").alias("rep")).checkpoint()
    sizes = label.groupBy("rep").agg(F.count(F.lit(1)).alias("c"))
    cycle_info = (label.join(sizes, "rep")
                  .join(nodes.select(F.col("x").alias("pred"), F.col("f").alias("z")), "z")
                  .join(on_cycle.select(F.col("z").alias("pred")), "pred", "left_semi")
                  .select(F.col("z").alias("entry"), "pred", "c"))

    # Distance from each cyclic walk to its cycle: binary lifting from the
    # largest level down, moving whenever the target is still off the cycle.
    flag = on_cycle.select(F.col("z").alias("y"), F.lit(True).alias("y_on"))
    tails = (cyclic.join(on_cycle.select(F.col("z").alias("x"), F.lit(True).alias("x_on")), "x", "left")
             .select("x", F.col("x").alias("cur"), F.lit(0).cast("long").alias("t"),
                     F.coalesce("x_on", F.lit(False)).alias("x_on")))
    for k in range(len(levels) - 2, -1, -1):
        step = levels[k].select(F.col("x").alias("cur"), F.col("y").alias("to")).join(
            flag.select(F.col("y").alias("to"), "y_on"), "to", "left")
        moved = tails.join(step, "cur", "left")
        go = (~F.col("x_on")) & F.col("y_on").isNull()
        tails = moved.select("x", F.when(go, F.col("to")).otherwise(F.col("cur")).alias("cur"),
                             (F.col("t") + F.when(go, F.lit(2 ** k)).otherwise(0)).alias("t"),
                             "x_on").checkpoint()
    first = levels[0].select(F.col("x").alias("cur"), F.col("y").alias("nxt"))
    entries = (tails.join(first, "cur", "left")
               .select("x", F.when(F.col("x_on"), F.col("x")).otherwise(F.col("nxt")).alias("entry"),
                       (F.col("t") + F.when(F.col("x_on"), 0).otherwise(1)).alias("t")))
    to_cycle = entries.join(cycle_info, "entry").select(
        F.col("x").alias("emp_id"), F.col("pred").alias("top_manager_id"),
        (F.col("t") + F.col("c") - 1).cast("int").alias("depth"),
        F.lit(True).alias("ends_in_cycle"))
    return to_end.unionByName(to_cycle).checkpoint()


def management_chain(employees: DataFrame, branch: DataFrame) -> DataFrame:
    """One row per employee: the chain's last employee, its length in links,
    and whether it stopped because the next link was already in the chain."""
    links = next_links(employees, branch)
    managed = manager_chains(links)
    rest = (links.join(managed.select(F.col("emp_id")), "emp_id", "left_anti")
            .join(managed.select(F.col("emp_id").alias("next_id"), F.col("top_manager_id").alias("_top"),
                                 F.col("depth").alias("_depth"),
                                 F.col("ends_in_cycle").alias("_cyc")), "next_id", "left")
            .select("emp_id",
                    F.coalesce("_top", "emp_id").alias("top_manager_id"),
                    F.when(F.col("next_id").isNull(), 0).otherwise(F.col("_depth") + 1)
                    .cast("int").alias("depth"),
                    F.coalesce("_cyc", F.lit(False)).alias("ends_in_cycle")))
    return managed.unionByName(rest).select(*RESULT_COLUMNS)
