"""The feature table kept up to date answer by answer.

Each dump time of a site is one update. An update compares the typed rows of
the tables it renews with those before, and recomputes only the answers whose
post, question, comments, links, votes or author changed. What came out
different is added to the table as a newer version of these answers; all other
rows stay as they are. The dump tables must still hold the dumps of a site's
last applied update.

A run is valid once it is recorded under ``applied``; a run that broke off is
neither read nor continued. Repeating a run finds nothing to apply.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerlens.operators.answers import post_facts
from answerlens.operators.features import FEATURE_NAMES
from answerlens.plans.joins import bounded_broadcast, fetched_broadcast
from answerlens.schemas import ENTITIES, FEATURE_COLUMNS
from answerlens.site_tables import next_run
from answerlens.sources import dumps
from answerlens.storage import finished_folders, saved
from answerlens.tables import DumpTables

ROW_SCHEMA = ", ".join(f"`{name}` {kind}" for name, kind in FEATURE_COLUMNS) + ", changed_us bigint, removed boolean"
#: What a changed row of each entity can touch, and the column that says which.
TOUCHES = {
    "post": ("post", "Id"), "comment": ("activity", "CommentPostId"), "vote": ("activity", "VotePostId"),
    "postlink": ("activity", "LinkPostId"), "user": ("author", "UserId"), "badge": ("author", "BadgeUserId"),
}


def _applied(spark: SparkSession, out_dir: str) -> DataFrame:
    """``site_id, applied_us``: the last update of each site."""
    parts = finished_folders(spark, os.path.join(out_dir, "applied"))
    schema = "site_id string, applied_us bigint"
    rows = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
    return rows.groupBy("site_id").agg(F.max("applied_us").alias("applied_us"))


def _versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of every answer's rows, removed answers included."""
    runs = [os.path.basename(part) for part in finished_folders(spark, os.path.join(out_dir, "applied"))]
    if not runs:
        return spark.createDataFrame([], ROW_SCHEMA)
    rows_dir = os.path.join(out_dir, "rows")
    reader = spark.read.schema(ROW_SCHEMA + ", run bigint").option("basePath", rows_dir)
    rows = reader.parquet(*(os.path.join(rows_dir, run) for run in runs))
    newest = rows.groupBy("site_id", "AnswerId").agg(F.max("run").alias("run"))
    return rows.join(newest, ["site_id", "AnswerId", "run"], "left_semi").drop("run")


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The feature table with ``changed_at``, the dump time of the last update that changed the answer."""
    rows = _versions(spark, out_dir).where("not removed")
    return rows.select(*FEATURE_NAMES, F.timestamp_micros("changed_us").alias("changed_at"))


def _different(new: DataFrame, old: DataFrame, *keys: str) -> DataFrame:
    """Keys whose rows are not the same in both tables, repeats counted, order ignored."""
    values = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in new.columns])
    signed = [
        df.select(*keys, values.alias("row"), F.lit(sign).alias("sign")) for df, sign in ((new, 1), (old.select(new.columns), -1))
    ]
    return signed[0].unionByName(signed[1]).groupBy(*keys, "row").agg(F.sum("sign").alias("n")).where("n != 0").select(*keys).distinct()


def _typed(tables: DumpTables, entity: str) -> DataFrame:
    rows = tables.scan(entity)
    return post_facts(rows) if entity == "post" else rows


def _apply(spark: SparkSession, tables_dir: str, out_dir: str, step: DataFrame, landed: DataFrame) -> None:
    """Applies one update, ``site_id, at, before``, of each of several sites."""

    def index(time: str) -> DataFrame:
        """The dump of every site and entity that counts at ``time``."""
        seen = landed.join(step, "site_id").where(F.col("dump_us") <= F.col(time))
        return seen.groupBy("site_id", "entity").agg(F.max("dump_us").alias("dump_us"))

    now, then = fetched_broadcast(index("at")), index("before")
    renewed = now.join(then, ["site_id", "entity", "dump_us"], "left_anti").select("site_id", "entity")
    then = fetched_broadcast(then.join(renewed, ["site_id", "entity"], "left_semi"))
    renewed = fetched_broadcast(renewed)
    new_tables = DumpTables(spark, tables_dir, persist=False, index=now)
    old_tables = DumpTables(spark, tables_dir, persist=False, index=then)
    new = {e: saved(_typed(new_tables, e), f"new-{e}") for e in ENTITIES}
    old_posts = saved(_typed(old_tables, "post"), "old-post")

    changed = []
    for entity, (kind, key) in TOUCHES.items():
        sites = renewed.where(F.col("entity") == entity)
        old = old_posts if entity == "post" else _typed(old_tables, entity)
        rows = _different(new[entity].drop("line_no").join(sites, "site_id", "left_semi"), old.drop("line_no"), "site_id", key)
        changed.append(rows.select("site_id", F.lit(kind).alias("kind"), F.col(key).alias("key")))
    changed = reduce(DataFrame.unionByName, changed).distinct()

    answers = new["post"].unionByName(old_posts).where("PostTypeId = 2").select("site_id", "Id", "ParentId", "OwnerUserId")
    reasons = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(c).alias("key"))
        for kind, c in (("post", "Id"), ("activity", "Id"), ("post", "ParentId"), ("author", "OwnerUserId"))
    ])
    touched = answers.select("*", F.inline(reasons)).join(changed, ["site_id", "kind", "key"], "left_semi")
    touched = saved(touched.select("site_id", F.col("Id").alias("AnswerId"), "ParentId", "OwnerUserId").distinct(), "touched")
    ids = touched.select("site_id", "AnswerId").distinct()

    # What the touched answers' features are made of, and nothing else.
    posts = ids.unionByName(touched.select("site_id", F.col("ParentId").alias("AnswerId"))).distinct()
    needed = {"post": posts, "activity": ids, "author": touched.select("site_id", "OwnerUserId").distinct()}

    def part(entity: str) -> DataFrame:
        kind, key = TOUCHES[entity]
        wanted = needed[kind].toDF("site_id", key)
        return new[entity].join(wanted, ["site_id", key], "left_semi")

    fresh = _Parts(spark, part).answer_features().join(ids, ["site_id", "AnswerId"], "left_semi").select(*FEATURE_NAMES)
    fresh = saved(fresh, "fresh-features")
    known = _versions(spark, out_dir).where("not removed").select(*FEATURE_NAMES).join(ids, ["site_id", "AnswerId"], "left_semi")
    different = _different(fresh, known, "site_id", "AnswerId").join(bounded_broadcast(step.select("site_id", "at")), "site_id")
    rows = different.join(fresh.withColumn("there", F.lit(True)), ["site_id", "AnswerId"], "left")
    out = rows.select(*FEATURE_NAMES, F.col("at").alias("changed_us"), F.col("there").isNull().alias("removed"))
    run = f"run={next_run(spark, os.path.join(out_dir, 'rows'))}"
    out.write.parquet(os.path.join(out_dir, "rows", run))
    step.select("site_id", F.col("at").alias("applied_us")).coalesce(1).write.parquet(os.path.join(out_dir, "applied", run))


class _Parts(DumpTables):
    """Dump tables whose posts are reduced to their facts already."""

    def __init__(self, spark: SparkSession, reader):
        super().__init__(spark, reader=reader)

    def post_facts(self) -> DataFrame:
        return self._keep("post_facts", lambda: self._read("post"))


def update_answers(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Applies every dump that is newer than what the table at ``out_dir`` holds; returns the number of updates.

    A site's updates are applied in the order of their dump times, those of
    different sites together.
    """
    parts = [
        dumps.read_dump_table(spark, tables_dir, e).select("site_id", F.unix_micros("dump_at").alias("dump_us")).distinct()
        .withColumn("entity", F.lit(e))
        for e in ENTITIES
    ]
    landed = fetched_broadcast(reduce(DataFrame.unionByName, parts))
    by_time = Window.partitionBy("site_id").orderBy("at")
    pending = (
        landed.select("site_id", F.col("dump_us").alias("at")).distinct()
        .join(_applied(spark, out_dir), "site_id", "left")
        .where("applied_us is null or at > applied_us")
        .withColumn("before", F.coalesce(F.lag("at").over(by_time), "applied_us"))
        .withColumn("number", F.row_number().over(by_time))
    )
    pending = fetched_broadcast(pending.select("site_id", "at", "before", "number"))
    sizes = pending.groupBy("number").count().orderBy("number").collect()
    for size in sizes:
        step = pending.where(F.col("number") == size["number"]).select("site_id", "at", "before")
        _apply(spark, tables_dir, out_dir, step, landed)
    return sum(size["count"] for size in sizes)
