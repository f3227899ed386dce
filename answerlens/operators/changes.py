"""What each dump of a site changed against the one before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerlens.plans.joins import bounded_broadcast
from answerlens.schemas import ENTITIES, INT, EntitySpec, Field
from answerlens.sources import dumps


def _entity_changes(lines: DataFrame, entity: str) -> DataFrame:
    """Changes between each two neighbouring dumps in one entity's raw lines."""
    older = F.lag("dump_at").over(Window.partitionBy("site_id").orderBy("dump_at"))
    pairs = lines.select("site_id", "dump_at").distinct().withColumn("previous_dump_at", older)
    pairs = bounded_broadcast(pairs.where("previous_dump_at is not null"))
    # A dump is the newer one of its own pair and the older one of the next.
    sides = pairs.select("site_id", "dump_at", F.col("dump_at").alias("pair"), F.lit(True).alias("newer")).unionByName(
        pairs.select("site_id", F.col("previous_dump_at").alias("dump_at"), F.col("dump_at").alias("pair"), F.lit(False).alias("newer"))
    )
    id_only = EntitySpec(entity, ENTITIES[entity].table, (Field("Id", "Id", INT, True),))
    compared = lines.join(sides.select("site_id", "dump_at"), ["site_id", "dump_at"], "left_semi")
    rows = dumps.parse_rows(dumps.spread(compared.where(dumps.is_row_line(F.col("line"))), lines), id_only)
    rows = rows.where("reason is null").select("site_id", "dump_at", "Id", F.xxhash64("line").alias("text"))
    # First each distinct line of an id, then each id: repeats and order cannot matter.
    texts = rows.join(sides, ["site_id", "dump_at"]).groupBy("site_id", "pair", "Id", "text").agg(
        F.bool_or("newer").alias("new"), F.bool_or(~F.col("newer")).alias("old")
    )
    ids = texts.groupBy("site_id", "pair", "Id").agg(
        F.bool_or("new").alias("new"), F.bool_or("old").alias("old"), F.bool_and(F.col("new") & F.col("old")).alias("same")
    )
    new, old, same = F.col("new"), F.col("old"), F.col("same")
    counts = {"added": new & ~old, "removed": old & ~new, "changed": new & old & ~same, "unchanged": same}
    found = ids.groupBy("site_id", F.col("pair").alias("dump_at")).agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    return pairs.join(found, ["site_id", "dump_at"], "left").fillna(0, list(counts)).select(
        "site_id", F.lit(entity).alias("entity"), "dump_at", "previous_dump_at", *counts
    )


def dump_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, entity and dump with an older one: ids added, removed, changed and unchanged.

    An id changed when the set of its distinct lines did. Lines that are no
    well-formed row with a whole-number Id are ignored.
    """
    parts = [_entity_changes(dumps.read_dump_table(spark, tables_dir, entity), entity) for entity in ENTITIES]
    return reduce(DataFrame.unionByName, parts)
