"""Request validation against a plain-Python statement of the rules, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.requests import parse_request_value, request_status

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
NON_FINITE = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
ASCII_SPACE = " \t\n\x0b\x0c\r"


def expected_status(vol, price):
    if vol is None or price is None:
        return "missing"
    v, p = vol.strip(ASCII_SPACE), price.strip(ASCII_SPACE)
    num_v, num_p = bool(NUMBER.fullmatch(v)), bool(NUMBER.fullmatch(p))
    inf_v, inf_p = bool(NON_FINITE.fullmatch(v)), bool(NON_FINITE.fullmatch(p))
    if not (num_v or inf_v) or not (num_p or inf_p):
        return "not_numeric"
    if inf_v or inf_p:
        return "not_finite"
    if float(v) < 0:
        return "negative"
    return "ok"


pieces = st.sampled_from(
    ["1", "0", "42", "-", "+", ".", "5", "e", "E", "3", " ", "\t", "nan", "NaN", "inf", "Infinity", ",", "１", "a", ""]
)
text = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text), min_size=1, max_size=30))
def test_status_matches_rules(spark, pairs):
    df = spark.createDataFrame(pairs, "v string, p string")
    got = df.select(
        "v", "p", request_status(F.col("v"), F.col("p")).alias("s"), parse_request_value(F.col("v")).alias("x")
    ).collect()
    for r in got:
        want = expected_status(r.v, r.p)
        assert r.s == want, (r.v, r.p)
        if want == "ok":
            assert r.x == float(r.v.strip(ASCII_SPACE))
