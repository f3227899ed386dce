"""Column rules against plain-Python statements of the same rules on generated text."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from answerlens.functions.columns import epoch_millis, typed_int, word_count


def java_split_pieces(text: str) -> int:
    """Pieces of a split at each single space, trailing empty pieces dropped."""
    if text == "":
        return 1
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


def strict_int(text: str):
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all(c in "0123456789" for c in body):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _evaluate(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in sorted(df.select("i", fn("v")).collect())]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\né😀", max_size=8), min_size=1, max_size=60))
def test_word_count_matches_split_rule(spark, texts):
    assert _evaluate(spark, word_count, texts) == [java_split_pieces(t) for t in texts]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(alphabet="+-0123456789 .e", max_size=12),
            st.integers(min_value=-(2**33), max_value=2**33).map(str),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_typed_int_matches_strict_rule(spark, texts):
    assert _evaluate(spark, typed_int, texts) == [strict_int(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)),
        min_size=1,
        max_size=40,
    )
)
def test_epoch_millis_round_trip(spark, stamps):
    texts = [d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.microsecond // 1000:03d}" for d in stamps]
    epoch = dt.datetime(1970, 1, 1)
    expected = [(d.replace(microsecond=(d.microsecond // 1000) * 1000) - epoch) // dt.timedelta(milliseconds=1) for d in stamps]
    assert _evaluate(spark, epoch_millis, texts) == expected
