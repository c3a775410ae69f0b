"""Landed-line rules against a plain-Python statement of them, on generated lines."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.sources import landing

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
NULL_TOKENS = {"", "null", "NULL", "N/A", "n/a", "NA", "NaN", "nan", "None"}


def expected(line):
    """(reason, values) for one data line under the header above."""
    text = line.rstrip("\r")
    if text.strip(" ") == "":
        return "blank", None
    fields = text.split(",")
    if len(fields) != 7:
        return "bad_field_count", None
    date = fields[0].strip(" ")
    ok_date = bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date))
    if ok_date:
        try:
            dt.date.fromisoformat(date)
        except ValueError:
            ok_date = False
    if not ok_date:
        return "bad_date", None
    values = [f.strip(" ") for f in fields[1:]]
    if not all(NUMBER.fullmatch(v) or v in NULL_TOKENS for v in values):
        return "bad_number", None
    return None, [None if v in NULL_TOKENS else float(v) for v in values]


dates = st.sampled_from(["2026-01-02", "2026-02-30", "2026-13-45", "01/02/2026", " 2026-03-04", "2024-02-29", ""])
values = st.sampled_from(["1", "1.5", " 12.50", "-3", "+2", "1.234E+06", "1e3", "null", "N/A", "NaN", "", "-", "abc", "5.", ".5"])
lines = st.builds(
    lambda d, vs, cr: ",".join([d, *vs]) + ("\r" if cr else ""),
    dates,
    st.lists(values, min_size=5, max_size=7),
    st.booleans(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=25))
def test_line_rules_match(spark, body):
    rows = [("landing/2026-01-02/b/stocks/GEN.csv", 1, HEADER)]
    rows += [("landing/2026-01-02/b/stocks/GEN.csv", i + 2, line) for i, line in enumerate(body)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    classified = landing.classify_lines(df, ["file_path"]).where("line_no > 1").collect()
    got = {r.line_no: r for r in classified}
    for i, line in enumerate(body):
        reason, vals = expected(line)
        if reason == "blank":
            assert i + 2 not in got
            continue
        r = got[i + 2]
        assert r.reason == reason, line
        if reason is None:
            assert [r.open_px, r.high_px, r.low_px, r.close_px, r.adj_close, r.volume] == vals
