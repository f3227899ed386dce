"""Reading staged dump lines into typed, validated entity tables.

A dump table holds the raw lines of one entity file for many sites and dumps:
``site_id, dump_at, line_no, line``. Reading one entity takes three steps:

1. keep the lines of each site's current (latest) dump of that table;
2. keep row lines: exactly two spaces, then ``<row ``;
3. parse each row with ``from_xml`` against an all-string schema of just the
   attributes the entity reads, then type and validate those attributes.

Step 3 yields one frame that carries, for every row line, either the typed
values or the reason it was rejected, so the typed table and the quarantine
are two filters of the same parse and together hold every row line once.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerlens.functions.columns import epoch_millis_sql, int_sql, present_sql, quote, sql_string, word_count_sql
from answerlens.plans.joins import bounded_broadcast
from answerlens.schemas import DATE, ENTITIES, INT, ROW_PREFIX, TEXT, WORDS, EntitySpec, Field

CORRUPT = "_corrupt_record"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    # Keep attribute text exactly; trimming would change integers and word counts.
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
}

LINE_COLUMNS = ("site_id", "dump_at", "line_no", "line")


LINE_SCHEMA = "site_id string, dump_at timestamp, line_no bigint, line string"


def read_dump_table(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """The raw dump lines of one entity, as staged under ``tables_dir``.

    The schema is given, so no footer is read to plan the scan.
    """
    spec = ENTITIES[entity]
    return spark.read.schema(LINE_SCHEMA).parquet(os.path.join(tables_dir, f"{spec.table}.parquet"))


def latest_dump_per_site(rows: DataFrame) -> DataFrame:
    """One row per site: the greatest ``dump_at`` of that site in ``rows``."""
    return rows.groupBy("site_id").agg(F.max("dump_at").alias("dump_at"))


# Sites times entities; real listings hold a few hundred sites.
MAX_INDEX_ROWS = 200_000
INDEX_SCHEMA = "site_id string, entity string, dump_us bigint"


def current_dump_index(spark: SparkSession, tables_dir: str, entities=tuple(ENTITIES)) -> DataFrame:
    """(site_id, entity, dump_us) of every site's current dump of each entity.

    One aggregation over the narrow site_id and dump_at columns of all the
    tables. The result has one row per site and entity; when it stays within
    ``MAX_INDEX_ROWS`` it is fetched once and shipped to every task as a
    broadcast table, so line tables are filtered where they are read and are
    never shuffled for it. A larger index stays a distributed join input.
    Dump times travel as epoch microseconds, so no time zone conversion can
    touch them on the way.
    """
    parts = [
        read_dump_table(spark, tables_dir, e).select("site_id", "dump_at").withColumn("entity", F.lit(e))
        for e in entities
    ]
    index = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("site_id", "entity")
        .agg(F.max("dump_at").alias("dump_at"))
        .select("site_id", "entity", F.unix_micros("dump_at").alias("dump_us"))
    )
    rows = index.limit(MAX_INDEX_ROWS + 1).collect()
    if len(rows) > MAX_INDEX_ROWS:
        return index
    return F.broadcast(spark.createDataFrame(rows, INDEX_SCHEMA))


def current_lines(rows: DataFrame, entity: str | None = None, index: DataFrame | None = None) -> DataFrame:
    """Lines of each site's current dump.

    With an ``index`` from ``current_dump_index`` the entity's entries are
    used; otherwise the per-site maximum of ``rows`` is measured and
    broadcast when small.
    """
    if index is None:
        latest = bounded_broadcast(latest_dump_per_site(rows))
        return rows.join(latest, ["site_id", "dump_at"], "left_semi")
    latest = index.where(F.col("entity") == F.lit(entity)).select("site_id", "dump_us")
    keyed = rows.withColumn("dump_us", F.unix_micros("dump_at"))
    return keyed.join(latest, ["site_id", "dump_us"], "left_semi").drop("dump_us")


def spread(lines: DataFrame, source: DataFrame) -> DataFrame:
    """Spreads lines over all cores when their ``source`` scan has fewer splits.

    XML parsing is CPU-bound; a table stored as a few large row groups would
    otherwise be parsed by a few tasks. Tables read in at least as many
    splits as there are cores (any large table) are left as they are, so no
    shuffle is added at scale. Only the plain file scan is inspected, which
    lists files but runs no job.
    """
    cores = source.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def is_row_line(line: Column) -> Column:
    return line.startswith(ROW_PREFIX)


def xml_schema(spec: EntitySpec) -> T.StructType:
    fields = [T.StructField("_" + f.attribute, T.StringType()) for f in spec.fields]
    fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


def _typed_sql(field) -> str:
    raw = quote("_" + field.attribute)
    if field.kind == INT:
        return int_sql(raw)
    if field.kind == DATE:
        return epoch_millis_sql(raw)
    if field.kind == TEXT:
        return f"coalesce({raw}, '')"
    if field.kind == WORDS:
        return word_count_sql(f"coalesce({raw}, '')")
    raise ValueError(field.kind)


def _first_sql(cases: list[tuple[str, str]]) -> str:
    """Name of the first case whose condition holds, else NULL."""
    if not cases:
        return "CAST(NULL AS STRING)"
    whens = " ".join(f"WHEN {cond} THEN {sql_string(name)}" for cond, name in cases)
    return f"CASE {whens} END"


def exact_names_sql(line: str, spec: EntitySpec) -> str:
    """``line`` with its attributes renamed that match one of ``spec`` only in another letter case.

    A session matches names in any case by default, but ``id`` is not ``Id``.
    The pattern steps over quoted values and doubles the first letter of such a name.
    """
    names = "|".join(f.attribute for f in spec.fields)
    quoted = """("[^"]*"|'[^']*')"""
    other_case = rf"(?<=\s)(?!(?:{names})\s*=)(?=(?i:{names})\s*=)(\w)"
    return f"regexp_replace({line}, {sql_string(f'{quoted}|{other_case}')}, '$1$2$2')"


def parse_rows(lines: DataFrame, spec: EntitySpec) -> DataFrame:
    """Parse row lines of one entity.

    Input: ``site_id, dump_at, line_no, line`` row lines. Output keeps those
    columns and adds the typed columns of ``spec`` plus ``reason`` and
    ``field``: NULL for a valid row; otherwise 'malformed' (not one
    well-formed element), 'missing' (first absent or empty required
    attribute) or 'unparsable' (first attribute, required then optional, whose
    text is not a valid integer or date).

    The projections are Spark SQL text, so building the plan costs a few
    calls into the JVM however many attributes the entity reads.
    """
    options = ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in XML_OPTIONS.items())
    ddl = ", ".join(f"{quote(f.name)} STRING" for f in xml_schema(spec).fields)
    parse = f"inline(array(from_xml({exact_names_sql('line', spec)}, {sql_string(ddl)}, map({options}))))"
    # inline(array(...)) evaluates from_xml once per line even after the
    # optimizer pushes filters on its fields down.
    parsed = lines.selectExpr(*LINE_COLUMNS, parse)
    typed = parsed.selectExpr(
        *LINE_COLUMNS,
        f"{quote(CORRUPT)} IS NOT NULL AS _malformed",
        *[f"{present_sql(quote('_' + f.attribute))} AS {quote('_has_' + f.attribute)}" for f in spec.fields],
        *[f"{_typed_sql(f)} AS {quote(f.column)}" for f in spec.fields],
    )
    missing = _first_sql([(f"NOT {quote('_has_' + f.attribute)}", f.attribute) for f in spec.required_fields])
    unparsable = _first_sql(
        [(f"{quote('_has_' + f.attribute)} AND {quote(f.column)} IS NULL", f.attribute) for f in spec.parsed_fields]
    )
    checked = typed.selectExpr(
        *LINE_COLUMNS,
        *[quote(c) for c in spec.columns],
        "_malformed",
        f"{missing} AS _missing",
        f"{unparsable} AS _unparsable",
    )
    return checked.selectExpr(
        *LINE_COLUMNS,
        *[quote(c) for c in spec.columns],
        "CASE WHEN _malformed THEN 'malformed' WHEN _missing IS NOT NULL THEN 'missing' "
        "WHEN _unparsable IS NOT NULL THEN 'unparsable' END AS reason",
        "CASE WHEN NOT _malformed THEN coalesce(_missing, _unparsable) END AS field",
    )


def only_sites(rows: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Rows of the listed sites only; ``sites`` (one row per site) is broadcast."""
    if sites is None:
        return rows
    return rows.join(bounded_broadcast(sites.select("site_id").distinct()), "site_id", "left_semi")


def parsed_current_rows(
    spark: SparkSession,
    tables_dir: str,
    entity: str,
    sites: DataFrame | None = None,
    index: DataFrame | None = None,
    more: tuple[Field, ...] = (),
) -> DataFrame:
    """Row lines of the current dumps of one entity, parsed (valid and rejected).

    ``sites`` optionally restricts the read to some sites (for incremental
    refreshes); ``index`` is a ``current_dump_index`` to reuse; ``more`` are
    attributes to read beside the usual ones.
    """
    raw = read_dump_table(spark, tables_dir, entity)
    rows = only_sites(raw, sites)
    if index is None:
        index = current_dump_index(spark, tables_dir, (entity,))
    lines = current_lines(rows, entity, index).where(is_row_line(F.col("line")))
    return parse_rows(spread(lines, raw), ENTITIES[entity].reading(*more))


_SQL_TYPES = {INT: "int", DATE: "bigint", TEXT: "string", WORDS: "int"}


def typed_schema(spec: EntitySpec) -> str:
    """DDL of a typed entity table: site_id, line_no, then the scan columns."""
    cols = ", ".join(f"`{f.column}` {_SQL_TYPES[f.kind]}" for f in spec.fields)
    return f"site_id string, line_no bigint, {cols}"


def typed_rows(parsed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Valid rows of a parsed frame: ``site_id, line_no`` and the typed columns."""
    return parsed.where(F.col("reason").isNull()).select("site_id", "line_no", *spec.columns)


def scan_entity(
    spark: SparkSession,
    tables_dir: str,
    entity: str,
    sites: DataFrame | None = None,
    index: DataFrame | None = None,
    more: tuple[Field, ...] = (),
) -> DataFrame:
    """Typed, validated rows of one entity over every site's current dump."""
    parsed = parsed_current_rows(spark, tables_dir, entity, sites, index, more)
    return typed_rows(parsed, ENTITIES[entity].reading(*more))


def scan_posts(spark, tables_dir):
    return scan_entity(spark, tables_dir, "post")


def scan_users(spark, tables_dir):
    return scan_entity(spark, tables_dir, "user")


def scan_comments(spark, tables_dir):
    return scan_entity(spark, tables_dir, "comment")


def scan_votes(spark, tables_dir):
    return scan_entity(spark, tables_dir, "vote")


def scan_badges(spark, tables_dir):
    return scan_entity(spark, tables_dir, "badge")


def scan_post_links(spark, tables_dir):
    return scan_entity(spark, tables_dir, "postlink")


def _with_entity(df: DataFrame, entity: str) -> DataFrame:
    return df.withColumn("entity", F.lit(entity))


def scan_dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row lines of every site's current dump in all six tables, unparsed."""
    parts = []
    index = current_dump_index(spark, tables_dir)
    for entity in ENTITIES:
        lines = current_lines(read_dump_table(spark, tables_dir, entity), entity, index)
        parts.append(
            _with_entity(lines.where(is_row_line(F.col("line"))), entity).select(
                "site_id", "entity", "line_no", "line"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def rejected_dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every current row line its typed scan rejects, with the reason."""
    parts = []
    index = current_dump_index(spark, tables_dir)
    for entity in ENTITIES:
        parsed = parsed_current_rows(spark, tables_dir, entity, index=index)
        parts.append(
            _with_entity(parsed.where(F.col("reason").isNotNull()), entity).select(
                "site_id", "entity", "line_no", "reason", "field", "line"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def dump_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and entity: current lines, row lines, valid and rejected rows.

    One scan and one aggregation per table. Lines that are no rows are
    emptied before the parse, which then has nothing to do for them.
    """
    parts = []
    index = current_dump_index(spark, tables_dir)
    for entity, spec in ENTITIES.items():
        raw = read_dump_table(spark, tables_dir, entity)
        lines = spread(current_lines(raw, entity, index), raw)
        rows = lines.withColumn("line", F.when(is_row_line(F.col("line")), F.col("line")))
        is_row = F.col("line").isNotNull()
        parts.append(
            parse_rows(rows, spec)
            .groupBy("site_id")
            .agg(
                F.max("dump_at").alias("dump_at"),
                F.count(F.lit(1)).alias("lines"),
                F.count_if(is_row).alias("row_lines"),
                F.count_if(is_row & F.col("reason").isNull()).alias("valid_rows"),
            )
            .withColumn("entity", F.lit(entity))
        )
    return reduce(DataFrame.unionByName, parts).select(
        "site_id",
        "entity",
        "dump_at",
        "lines",
        "row_lines",
        "valid_rows",
        (F.col("row_lines") - F.col("valid_rows")).alias("rejected_rows"),
    )


def latest_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (site, entity, dump) with its line count, whether it is current,
    and the next newer dump of the same site and entity."""
    from pyspark.sql import Window

    parts = [
        read_dump_table(spark, tables_dir, entity)
        .groupBy("site_id", "dump_at")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("entity", F.lit(entity))
        for entity in ENTITIES
    ]
    dumps = reduce(DataFrame.unionByName, parts)
    # The window runs over the small per-dump table, never over lines.
    w = Window.partitionBy("site_id", "entity").orderBy("dump_at")
    newer = F.lead("dump_at").over(w)
    return dumps.select(
        "site_id",
        "entity",
        "dump_at",
        "lines",
        newer.isNull().alias("is_current"),
        newer.alias("newer_dump_at"),
    )
