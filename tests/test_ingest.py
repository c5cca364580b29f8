"""Dump lines, merges and incremental scoring."""

import datetime as dt
import os
import tempfile

import pytest

# Dump lines made up for the test, including deliberately broken ones.
LINES = [
    ("\ufeff<?xml version=\"1.0\" encoding=\"utf-8\"?>", None),
    ("<users>", None),
    ("  <row Id=\"1\" Reputation=\"10\" DisplayName=\"007\" Location=\"\" CreationDate=\"2020-01-02T03:04:05.678\" />", None),
    ("  <row Id=\"2\" DisplayName=\"a &amp;lt; b&#xA;c\" Location=\" pad \" />", None),
    ("", None),
    ("  <row Id=\"3\" DisplayName=\"cut", "truncated"),
    ("  <row Id=\"4\" DisplayName=\"x\" Location=\"y >", "truncated"),
    ("  <row Id=\"5\" DisplayName=\"x\"y\" />", "quoting"),
    ("  <row Id=\"6\" DisplayName=\"a & b\" />", "entity"),
    ("  <other Id=\"7\" />", "other"),
    ("</users>", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, "delta-0001/Users.xml", i + 1, l) for i, (l, _) in enumerate(LINES)],
                                 "line_id long, dump_name string, line_no long, line string")


def test_with_sentiment_keeps_rows_and_scores_each_key_once(spark):
    from forumspark.operators.sentiment import with_sentiment
    lex = spark.createDataFrame([("good", 1.9)], "token string, valence double")
    # Rows fanned out over tags share their text; all rows and columns stay.
    df = spark.createDataFrame([(1, "a", "good"), (1, "b", "good"), (2, "a", None)], "id long, tag string, body string")
    out = with_sentiment(df, "id", "body", lex).collect()
    assert len(out) == 3 and out[0].asDict().keys() >= {"id", "tag", "body", "compound", "overall_is_positive"}
    assert {r.compound for r in out if r.id == 1} == {0.4404} and [r.compound for r in out if r.id == 2] == [0.0]
