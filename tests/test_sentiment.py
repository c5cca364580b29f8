"""Sentiment scoring: worked cases, agreement with a plain-Python statement of the rules, properties."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F
from forumspark.functions.html import strip_html
from forumspark.functions.rounding import round_half_even
from forumspark.operators import sentiment
from forumspark.operators.sentiment import score_latest, score_text

# A small test lexicon; values are made up for the test.
LEXICON = [("good", 1.9), ("bad", -2.5), ("best", 3.2), ("stupid", -2.4), ("idiot", -2.3), ("right", 0.8),
           ("least", 0.5), ("shit", -2.0)]

CASES = [
    ("good", (0.0, 0.0, 1.0, 0.4404)),
    ("bad", (1.0, 0.0, 0.0, -0.5423)),
    ("not good", (0.706, 0.294, 0.0, -0.3412)),
    ("very good", (0.0, 0.238, 0.762, 0.4927)),
    ("good!", (0.0, 0.0, 1.0, 0.4926)),
    ("This is GOOD", (0.0, 0.355, 0.645, 0.5622)),
    ("good but bad", (0.617, 0.130, 0.253, -0.5859)),
    ("plain words", (0.0, 1.0, 0.0, 0.0)),
    (None, (0.0, 0.0, 0.0, 0.0)),
    ("", (0.0, 0.0, 0.0, 0.0)),
    ("<p></p>", (0.0, 0.0, 0.0, 0.0)),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double")


def test_worked_cases(spark, lexicon):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id long, body string")
    got = {r.id: (r.negative, r.neutral, r.positive, r.compound)
           for r in score_text(docs, "id", "body", lexicon).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == pytest.approx(want, abs=1e-12), CASES[i][0]


EDGE_TEXTS = [
    "good good bad", "never so good", "kind of good", "GOOD BAD ok", "not very good", "isn't good at all",
    "at least good", "very least good", "the least good", "least good", "yeah right", "the shit is bad",
    "it is sort of good", "so so good", "never this good really", "good?? bad??", "good!!!!!! wow",
    "GOOD", "VERY GOOD thing", "VERY good Thing", ",good .bad good. bad,", "good!!!! x", "x good'",
    "Good good GOOD", "bad but good but bad", "nope... good", "kinda good", "hardly bad at all", "?!?!good",
    "a b c d e good", "good bad　good", "don't", "­ good",
]


@pytest.mark.parametrize("html,text", [
    ("<p>a</p><p>b</p>", "ab"), ("&lt;b&gt;", "<b>"), ("&amp;lt;", "&lt;"), ("a < b", "a < b"),
    ("<code>x</code>", "x"), (None, ""), ("x<!-- c > d -->y", "xy"), ("<script>s</script>t", "t"),
    ("&#39;&#x27;&#xA;", "''\n"), ("a&nbsp;b", "a b"), ("&#38;amp;", "&amp;"), ("&bogus; x", "&bogus; x"),
])
def test_html_cases(spark, html, text):
    df = spark.createDataFrame([(html,)], "h string")
    assert df.select(strip_html("h")).first()[0] == text


def test_scores_depend_only_on_text(spark, lexicon):
    # Copies of a row and other rows sharing a text give the same scores.
    docs = spark.createDataFrame([(1, "good but bad"), (1, "good but bad"), (2, "good but bad"), (3, "bad")],
                                 "id long, body string")
    got = {r.id: (r.negative, r.neutral, r.positive, r.compound)
           for r in score_text(docs, "id", "body", lexicon).collect()}
    assert len(got) == 3 and got[1] == got[2]


def test_scoring_makes_no_row_per_word(spark, lexicon):
    # The work per text then stays in its own row, however many of its words are in the lexicon.
    docs = spark.createDataFrame([(1, "good bad " * 1000)], "id long, body string")
    scored = score_text(docs, "id", "body", lexicon)
    assert "Generate" not in scored._jdf.queryExecution().optimizedPlan().toString()
    assert scored.count() == 1


def test_latest_version_is_scored_in_one_pass(spark, lexicon):
    docs = spark.createDataFrame([(1, 1, "good"), (1, 2, "<p>bad</p>"), (1, None, "good"), (2, 5, "good"), (2, 5, "good"), (3, None, "bad"), (None, 1, "bad")],
                                 "id long, version int, body string")
    got = {r.id: (r.version, r.compound > 0) for r in score_latest(docs, "id", "body", lexicon, "version").collect()}
    assert got == {1: (2, False), 2: (5, True)}
    # The rows are not read a second time to find their latest versions.
    assert "Join" not in score_latest(docs, "id", "body", lexicon, "version")._jdf.queryExecution().optimizedPlan().toString()


def test_texts_in_one_row_group_are_scored_by_many_tasks(spark, lexicon, monkeypatch, tmp_path):
    monkeypatch.setattr(sentiment, "PARTITIONS_KEY", "not.set")
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, "good").otherwise("bad").alias("body"))
    rows.coalesce(1).write.parquet(str(tmp_path / "one"))
    rows.repartition(spark.sparkContext.defaultParallelism).write.parquet(str(tmp_path / "many"))
    dealt = {}
    for name in ("one", "many"):
        scored = score_text(spark.read.parquet(str(tmp_path / name)), "id", "body", lexicon)
        dealt[name] = "RepartitionByExpression" in scored._jdf.queryExecution().optimizedPlan().toString()
        assert scored.where((F.col("compound") > 0) == (F.col("id") % 2 == 0)).count() == 20_000
    assert dealt == {"one": True, "many": False}


def test_score_properties(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "post_comments.parquet"))
    lex_df = spark.read.parquet(os.path.join(sf001, "lexicon.parquet"))
    for r in score_text(raw, "_Id", "_Text", lex_df).collect():
        total = r.negative + r.neutral + r.positive
        assert total == 0 or abs(total - 1) <= 0.002
        assert -1 <= r.compound <= 1


def test_rounding_matches_python(spark):
    rng = random.Random(7)
    values = [rng.random() * rng.choice([1, -1]) for _ in range(3000)]
    values += [0.5005, 0.0005, 0.0015, 0.125, 0.2345, -0.00049, 0.99995, 0.0, -0.0, 1.0, 0.4404499999]
    values += [k / 2000 for k in range(2001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_half_even(F.col("x"), 3).alias("r3"), round_half_even(F.col("x"), 4).alias("r4")).collect()
    for r in got:
        assert r.r3 == round(r.x, 3) and math.copysign(1, r.r3) == math.copysign(1, round(r.x, 3)), r
        assert r.r4 == round(r.x, 4), r
