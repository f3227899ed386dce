"""Conversations from reply trees: the best root-to-leaf path of each tree, formatted for training.

Replies point at their parent message. Self-joins that double the distance
each time give every message its root, depth and path score; the leaves of a
tree are ranked by the mean score of their path, and the same joins, taken from
far to near, list the messages of the chosen paths. A chain of n replies takes
about log2(n) joins and no list of ids grows on the way.

A conversation is ``<turn ROLE>`` line, text, ``</turn>`` line for each message. ``&`` and ``<``
inside texts are escaped as in XML (roles also ``>``), so no text can close
its turn or open another, and the original comes back exactly.

Null roles and texts count as empty and null scores as 0. A parent that does
not exist makes its reply a root. Replies that answer each other in a circle
have no root and are left out. Of repeated (tree, message) ids all texts
are kept, in one turn each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerlens.storage import saved

_KEY = ["tree", "node"]
_ROLE = "replace(substring_index(substr(t, 7), '>', 1), '&gt;', '>')"
_TEXT = "substr(t, locate('>', t) + 2)"


def _escaped(column: str) -> str:
    return f"replace(replace(coalesce({column}, ''), '&', '&amp;'), '<', '&lt;')"


def _plain(expression: str) -> str:
    return f"replace(replace({expression}, '&lt;', '<'), '&amp;', '&')"


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, node, up`` (steps above the leaf) of the best ``branches`` paths of each tree."""
    nodes = messages.groupBy(*_KEY).agg(F.max("parent").alias("parent"), F.max(F.coalesce("score", F.lit(0.0))).alias("score"))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    nodes = saved(
        nodes.join(known, ["tree", "parent"], "left").select(*_KEY, F.when(F.col("known"), F.col("parent")).alias("parent"), "score"),
        "thread-messages",
    )
    # jump: the ancestor 2^k steps up, null beyond the root; total and steps: of the way to it.
    jumps = [nodes.select(*_KEY, F.col("parent").alias("jump"), F.col("score").alias("total"), F.lit(1).alias("steps"))]
    limit = nodes.count()
    while 2 ** len(jumps) <= 2 * limit and not jumps[-1].where("jump is not null").isEmpty():
        ahead = jumps[-1].select("tree", F.col("node").alias("jump"), F.col("jump").alias("next"), F.col("total").alias("more"), F.col("steps").alias("on"))
        jumps.append(
            saved(
                jumps[-1].join(ahead, ["tree", "jump"], "left").select(
                    *_KEY, F.col("next").alias("jump"),
                    (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                    (F.col("steps") + F.coalesce("on", F.lit(0))).alias("steps"),
                ),
                "thread-jumps",
            )
        )
    answered = nodes.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    leaves = jumps[-1].where("jump is null").join(answered, _KEY, "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    leaves = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    for k in reversed(range(len(jumps))):
        far = jumps[k].where("jump is not null").select(*_KEY, "jump")
        both = F.expr(f"array(struct(node, up), struct(jump as node, cast(up + {2**k} as int) as up))")
        paths = (
            paths.join(far, _KEY, "left")
            .select("tree", "leaf", F.explode(F.when(F.col("jump").isNull(), F.slice(both, 1, 1)).otherwise(both)).alias("at"))
            .select("tree", "leaf", "at.*")
        )
    return paths


def conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, formatted, loss_spans``: each chosen path as one text.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``.
    ``loss_spans`` are the ``(start, length)`` in characters of the assistant's texts.
    """
    turns = chosen_paths(messages, branches).join(messages.select(*_KEY, "role", "text"), _KEY)
    turns = turns.select(
        "tree", "leaf", "up",
        F.expr(f"concat('<turn ', replace({_escaped('role')}, '>', '&gt;'), '>\\n')").alias("head"),
        F.expr(_escaped("text")).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learn"),
    )
    turns = turns.groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "head", "body", "learn"))).alias("turns")
    )
    # Where each turn starts is the sum of the lengths before it.
    starts = F.expr(
        "aggregate(turns, struct(0L as at, cast(array() as array<struct<start:bigint,length:bigint>>) as spans),"
        " (s, t) -> struct(s.at + length(t.head) + length(t.body) + 8 as at,"
        " if(t.learn, array_append(s.spans, struct(s.at + length(t.head) as start, cast(length(t.body) as bigint) as length)),"
        " s.spans) as spans)).spans"
    )
    text = F.expr("array_join(transform(turns, t -> concat(t.head, t.body, '\\n</turn>')), '')")
    return turns.select("tree", "leaf", text.alias("formatted"), starts.alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) parsed from the text, and ``learned``, the text under the loss spans."""
    turns = F.expr(
        "transform(filter(split(formatted, '\\n</turn>'), t -> t != ''), t -> struct("
        f"{_plain(_ROLE)} as role,"
        f" {_plain(_TEXT)} as text))"
    )
    learned = F.expr(
        _plain("array_join(transform(loss_spans, s -> substr(formatted, cast(s.start + 1 as int), cast(s.length as int))), '')")
    )
    return formatted.withColumn("turns", turns).withColumn("learned", learned)
