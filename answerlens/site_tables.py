"""Tables stored site by site, of which every run replaces whole sites.

A run writes its rows into a folder of its own, then publishes which run holds
each site as a new version of a small index. Readers follow the newest
finished index, so they see either all of a run or none of it, and a site whose
new rows are none loses its old ones. Nothing is overwritten or deleted: a run
that fails leaves an unused folder behind, and runs that no site refers to any
more may be removed when nobody reads them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.plans.joins import bounded_broadcast, fetched_broadcast
from answerlens.storage import latest_version, version_number

INDEX_SCHEMA = "site_id string, run bigint"
BUILT_SCHEMA = "site_id string, entity string, version bigint"


def next_run(spark: SparkSession, runs: str) -> int:
    """A run number that no earlier run took, finished or not."""
    return version_number(latest_version(spark, runs, "run")) + 1


def replace_sites(rows: DataFrame, sites: DataFrame, path: str, *partitions: str) -> None:
    """Makes ``rows`` the only rows of the listed ``sites`` in the table at ``path``.

    Rows are rebalanced by the partition columns first, so each site is
    written by few tasks (few files) while adaptive execution splits a site
    too large for one task and merges small ones.
    """
    spark = rows.sparkSession
    runs, index = os.path.join(path, "runs"), os.path.join(path, "index")
    run = next_run(spark, runs)
    keys = ("site_id", *partitions)
    rows.hint("rebalance", *keys).write.partitionBy(*keys).parquet(os.path.join(runs, f"run={run}"))
    current = sites.select("site_id").distinct().withColumn("run", F.lit(run).cast("bigint"))
    before = latest_version(spark, index, "run", finished=True)
    if before is not None:
        kept = spark.read.schema(INDEX_SCHEMA).parquet(before).join(current, "site_id", "left_anti")
        current = current.unionByName(kept)
    current.coalesce(1).write.parquet(os.path.join(index, f"run={run}"))


def read_sites(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current rows of every site; ``schema`` names the partition columns too."""
    index = latest_version(spark, os.path.join(path, "index"), "run", finished=True)
    if index is None:
        return spark.createDataFrame([], schema)
    current = bounded_broadcast(spark.read.schema(INDEX_SCHEMA).parquet(index))
    # Named one by one, the runs in use are picked before any file is listed or read.
    runs = [r["run"] for r in current.select("run").distinct().collect()]
    rows = spark.read.schema(f"{schema}, run bigint").parquet(os.path.join(path, "runs")).where(F.col("run").isin(runs))
    return rows.join(current, ["site_id", "run"], "left_semi").drop("run")


def refresh_sites(versions: DataFrame, path: str, build: Callable[[DataFrame], DataFrame]) -> int:
    """Recomputes the sites with newer input than the table at ``path`` was built from.

    ``versions`` holds the newest (site_id, entity, version) of the input;
    ``build`` gives the rows of the sites passed to it. A failed run is made
    up for by the next one, and a run without newer input does nothing.
    Returns the number of recomputed sites.
    """
    spark = versions.sparkSession
    state = os.path.join(path, "built")
    newest = latest_version(spark, state, "run", finished=True)
    built = spark.read.schema(BUILT_SCHEMA).parquet(newest) if newest else spark.createDataFrame([], BUILT_SCHEMA)
    known = built.withColumnRenamed("version", "known")
    changed = fetched_broadcast(
        versions.join(known, ["site_id", "entity"], "left")
        .where(F.col("known").isNull() | (F.col("version") > F.col("known")))
        .select("site_id")
        .distinct()
    )
    recomputed = changed.count()
    if recomputed:
        # Taken before the build, so input that arrives meanwhile counts as newer next time.
        fresh = fetched_broadcast(versions.join(changed, "site_id", "left_semi").select("site_id", "entity", "version"))
        replace_sites(build(changed), changed, path)
        kept = built.join(changed, "site_id", "left_anti")
        kept.unionByName(fresh).coalesce(1).write.parquet(os.path.join(state, f"run={next_run(spark, state)}"))
    return recomputed
