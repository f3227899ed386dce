"""Column expressions that turn dump attribute text into typed values.

Each rule is written once as Spark SQL text over a column expression, so a
whole entity's projection can be sent to the JVM in one call; the
``Column`` helpers wrap the same text. All are built-in expressions: they
run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only: no padding, decimals or exponents.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# yyyy-MM-ddTHH:mm:ss with one to three fraction digits, nothing after.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}\z"
# The zone suffix added before parsing makes the result independent of the session time zone.
DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def present_sql(expr: str) -> str:
    """True when an attribute is there and not empty."""
    return f"({expr} IS NOT NULL AND {expr} <> '')"


def int_sql(expr: str) -> str:
    """Strict 32-bit integer, NULL when the text is not one (overflow included)."""
    return f"CASE WHEN {expr} RLIKE {sql_string(INT_PATTERN)} THEN try_cast({expr} AS INT) END"


def epoch_millis_sql(expr: str) -> str:
    """A UTC ``yyyy-MM-ddTHH:mm:ss.f`` date as epoch milliseconds, else NULL.

    The fraction is decimal ('.5' is 500 ms) and the date must exist on the
    calendar (30 February does not).
    """
    parsed = f"try_to_timestamp(concat({expr}, 'Z'), {sql_string(DATE_FORMAT)})"
    return f"CASE WHEN {expr} RLIKE {sql_string(DATE_PATTERN)} THEN unix_millis({parsed}) END"


def word_count_sql(expr: str) -> str:
    """Number of pieces of the text split at every single space.

    Trailing empty pieces are dropped and the others kept, so '' counts 1,
    only spaces count 0, 'a  b' counts 3 and ' a' counts 2. Tabs, newlines and
    other white space do not separate words.
    """
    return (
        f"CASE WHEN {expr} = '' THEN 1 WHEN rtrim({expr}) = '' THEN 0 "
        f"ELSE size(split(rtrim({expr}), ' ')) END"
    )


def typed_int(name: str) -> Column:
    return F.expr(int_sql(quote(name)))


def epoch_millis(name: str) -> Column:
    return F.expr(epoch_millis_sql(quote(name)))


def word_count(name: str) -> Column:
    return F.expr(word_count_sql(quote(name)))


def answer_delay(answer_ms: Column, question_ms: Column) -> Column:
    """Milliseconds from question to answer; negative when the answer is older."""
    return answer_ms - question_ms
