"""Property test: the Spark text parsers agree with plain Python parsers on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopsight.functions.exprs import parse_sale_time, plain_number

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def py_number(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    return float(t) if NUMBER.fullmatch(t) else None


def py_time(s):
    if s is None:
        return None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                         (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")):
        if re.fullmatch(pattern, s, flags=re.ASCII):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


pieces = st.sampled_from(["0", "7", "12", "3.5", ".5", "5.", "-", "+", " ", ",", "e3", "1,299.00",
                          "NaN", "inf", "two", "\t", "00", "9"])
number_text = st.one_of(st.none(), st.lists(pieces, max_size=4).map("".join))
digits = st.integers(0, 99).map(lambda i: f"{i:02d}")
time_text = st.one_of(
    st.none(), st.text(max_size=6),
    st.builds(lambda y, m, d, h, mi, s: f"{y}-{m}-{d} {h}:{mi}:{s}",
              st.integers(1999, 2031), digits, digits, digits, digits, digits),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1999, 2031), digits, digits),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", digits, digits, st.integers(1999, 2031)))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(number_text, time_text), min_size=1, max_size=60))
def test_parsers_match_python(spark, rows):
    df = spark.createDataFrame(rows, "n string, t string")
    got = df.select(plain_number("n").alias("x"), parse_sale_time("t").alias("y")).collect()
    for (n, t), r in zip(rows, got):
        assert r.x == py_number(n), (n, r.x)
        assert r.y == py_time(t), (t, r.y)
