"""Personal data in texts: fixed kinds by pattern, further identifiers by learned context.

E-mail and IP addresses, payment card and phone numbers are found by pattern
and checked (address parts, check digit, length). These finds are seeds: the
label in front of a value (``Mobile:``, ``card no =``) becomes a lexical
pattern, scored by how sure its distinct values are; a value is as sure as its
best label. Scores travel over the graph of labels and values for some rounds,
then values behind labels of high confidence are identifiers too, although no
fixed pattern matches them.

Everything is built-in column functions. Null texts count as empty. Labels are
counted over all rows, each distinct value once, so many copies of a document
prove no more than one. Repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerlens.plans.joins import bounded_broadcast
from answerlens.storage import saved

KINDS = ("email", "ip", "card", "phone")
# The patterns loop without giving back (++), and start only where a longer
# match could not have (\G: right after the last one), so long runs of one kind of
# character take time in proportion to their length.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Only whole runs of 16 to 19 digits match, so lists of other numbers cost next to nothing.
    "card": r"[0-9](?<![0-9].)(?<![0-9][\x20-].)(?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for the pattern to be worth trying.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Groups of digits, joined by marks; a value is several of them with spaces between, or runs to the next space.
_GROUP = r"\(?[0-9][0-9()]*+(?:[./-]++[0-9()]++)*+(?![A-Za-z0-9])"
_GROUPS = rf"[A-Z]{{0,2}}\+?{_GROUP}(?:\x20(?:[./-]\x20)?{_GROUP})++"
_LABELLED = rf"(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9_.-]{{1,30}}\x20?[:=#]\x20?[\"']?(?:{_GROUPS}|[^\s\"',;]{{2,}}+)"
_VALUE = r"^[^:=#]*[:=#]\x20?[\"']?(.*)$"
ROUNDS = 3
#: A label needs this confidence and this many distinct values that seeds vouch for.
SURE, SEEDS = 0.7, 3


def _literal(pattern: str) -> str:
    return "r'" + pattern.replace("'", "\\x27") + "'"


def _found(text: str, pattern: str, needs: str = "") -> str:
    """SQL for ``(start, end, value)`` of all matches of ``pattern``."""
    regex = _literal(pattern)
    guard = f"{text} rlike '[0-9]'" if not needs else f"contains({text}, '{needs}')"
    # What stands between the matches tells where they are.
    return (
        f"if({guard}, aggregate(zip_with(split({text}, {regex}, -1), regexp_extract_all({text}, {regex}, 0),"
        " (gap, value) -> struct(gap, value)),"
        " struct(0 as at, cast(array() as array<struct<start:int,end:int,value:string>>) as found),"
        " (s, m) -> if(m.value is null, s, struct(s.at + length(m.gap) + length(m.value) as at,"
        " array_append(s.found, struct(s.at + length(m.gap) as start, s.at + length(m.gap) + length(m.value) as end, m.value as value)) as found)))"
        ".found, cast(array() as array<struct<start:int,end:int,value:string>>))"
    )


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


_LUHN = (
    "aggregate(sequence(1, length({d})), 0, (sum, i) -> sum + if(i % 2 = 1, int(substr({d}, -i, 1)),"
    " int(substr({d}, -i, 1)) * 2 - if(int(substr({d}, -i, 1)) > 4, 9, 0))) % 10 = 0"
)
_CHECKS = {
    "email": "true",
    "ip": "forall(split(m.value, '[.]'), p -> length(ltrim('0', p)) <= 3 and coalesce(try_cast(p as decimal(38,0)), if(ltrim('0', p) = '', 0, 999)) <= 255)",
    "card": f"if(length({_digits('m.value')}) between 16 and 19, {_LUHN.format(d=_digits('m.value'))}, false)",
    "phone": f"length({_digits('m.value')}) between 8 and 15",
}


def fixed_kinds(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``email``, ``ip``, ``card`` and ``phone``: arrays of ``(start, end, value)``, end exclusive."""
    text = f"coalesce(`{text_col}`, '')"
    found = documents.select("*", *(F.expr(_found(text, _PATTERNS[k], _NEEDS[k])).alias(k) for k in KINDS))
    return found.select(*documents.columns, *(F.expr(f"filter({k}, m -> {_CHECKS[k]})").alias(k) for k in KINDS))


def _learned_labels(labelled: DataFrame) -> DataFrame:
    """Labels whose values are personal data with high confidence."""
    edges = saved(labelled.groupBy("label", "value").agg(F.max("seed").alias("seed")), "label-values")
    scores = edges.select("label", "value", "seed", F.col("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        labels = scores.groupBy("label").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count_if(F.col("score") >= SURE).alias("sure")
        )
        labels = labels.where((F.col("confidence") >= SURE) & (F.col("sure") >= SEEDS))
        values = edges.join(labels, "label").groupBy("value").agg(F.max("confidence").alias("confidence"))
        scores = edges.join(values, "value", "left").select(
            "label", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("confidence", F.lit(0.0))).alias("score")
        )
        scores = saved(scores, "label-scores")
    return labels.select("label")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with the fixed kinds and ``learned``, all arrays of ``(start, end, value)``."""
    base = fixed_kinds(documents, text_col)
    text = f"coalesce(`{text_col}`, '')"
    labelled = base.select(
        F.col(id_col).alias("id"), F.xxhash64(F.expr(text)).alias("content"), *KINDS,
        F.explode(F.expr(_found(text, _LABELLED))).alias("m"),
    ).withColumn("value", F.regexp_extract("m.value", _VALUE, 1))
    # A seed behind the label stands for the whole value, which may hold spaces.
    seed = f"get(filter(concat({', '.join(KINDS)}), b -> b.start < m.end and b.end > m.end - length(value)), 0).value"
    labelled = labelled.select(
        "id", "content", F.expr("m.end - length(value)").alias("start"), F.expr("m.end").alias("end"),
        F.expr("lower(regexp_extract(m.value, '^([^:=#]*?) ?[:=#]', 1))").alias("label"),
        F.expr(f"coalesce({seed}, value)").alias("value"), F.expr(f"{seed} is not null").alias("seed"),
    ).where("seed or (length(value) >= 5 and value rlike '[0-9]')")
    labelled = saved(labelled, "labelled-values")
    more = labelled.where("not seed").join(_learned_labels(labelled), "label")
    more = more.groupBy("id", "content").agg(F.sort_array(F.collect_set(F.struct("start", "end", "value"))).alias("learned"))
    # Usually few documents hold any; then no text has to be shuffled.
    more = bounded_broadcast(saved(more, "learned-values").withColumnsRenamed({"id": "_id", "content": "_content"}))
    match = (F.col(id_col) == F.col("_id")) & (F.xxhash64(F.expr(text)) == F.col("_content"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    return base.join(more, match, "left").select(*base.columns, F.coalesce("learned", none).alias("learned"))


def masked(text_col: str = "text", kinds: tuple[str, ...] = (*KINDS, "learned")) -> Column:
    """The text with each found value replaced by its kind, e.g. ``<EMAIL>``; overlapping finds become one."""
    spans = ", ".join(f"transform({k}, m -> struct(m.start, m.end, '<{k.upper()}>' as mask))" for k in kinds)
    return F.expr(
        f"if({' + '.join(f'size({k})' for k in kinds)} = 0, `{text_col}`, aggregate(array_sort(concat({spans})),"
        " struct(0 as at, cast(array() as array<string>) as parts), (s, m) -> if(m.start < s.at,"
        " struct(greatest(s.at, m.end) as at, s.parts as parts), struct(m.end as at,"
        f" concat(s.parts, array(substr(`{text_col}`, s.at + 1, m.start - s.at), m.mask)) as parts)),"
        f" s -> array_join(s.parts, '') || substr(`{text_col}`, s.at + 1)))"
    )
