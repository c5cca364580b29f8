"""Inputs that must come through unchanged: character references, padded names, odd dump and ARFF lines. All are made up."""

import datetime as dt
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from forumspark.functions.html import NAMED_ENTITIES, plain_text, strip_html
from forumspark.operators.graph import connected_components, pagerank
from forumspark.plans import forum
from forumspark.sources.arff import read_arff
from forumspark.sources.tables import read_table, write_csv_report


def test_every_kind_of_character_reference(spark):
    text = "&alpha;&frac12;&ecirc;&rArr; &#0000000065; &#x1F600; &#99999999999999999999; &amp;lt; &unknown; a & b"
    got = spark.createDataFrame([(text,)], "t string").select(strip_html("t")).first()[0]
    assert got == "α½ê⇒ A 😀 \ufffd &lt; &unknown; a & b"


def test_plain_text_is_the_same_in_python_and_in_columns(spark):
    parts = ["<p>", "</P >", "<script>", "<scripté>", "<SCRIPT src='x'>", "</script >", "<style\n>", "</style>", "<!--", "-->", "<", ">", "<1", "<é>", "<ſ>",
             "&", ";", "&amp;", "&#", "&#0;", "&#150;", "&#x81;", "&#X1f600;", "&#55296;", "&#x110000;", "&#00000000000065;", "&#12345678;",
             "&bogus;", "&frac12;", "a", " é", "\n", "\u2028", "\u00a0"]
    rng = random.Random(3)
    texts = [None, "", *(f"&{name};" for name in NAMED_ENTITIES), *("".join(rng.choices(parts, k=9)) for _ in range(5000))]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_html("t").alias("plain")).collect()
    assert [r.t for r in rows if plain_text(r.t) != r.plain] == []


def test_csv_report_keeps_text(spark, tmp_path):
    rows = [(1, "  padded "), (2, 'a "quoted", name'), (3, "two\nlines"), (4, "back\\slash")]
    back = write_csv_report(spark.createDataFrame(rows, "i int, t string"), str(tmp_path / "r"), ["i"])
    assert sorted(map(tuple, back.collect())) == rows


def test_arff_values_may_begin_with_an_at_sign(spark, tmp_path):
    (tmp_path / "x.arff").write_text("@RELATION r\n@ATTRIBUTE name STRING\n@ATTRIBUTE n INTEGER\n@DATA\n@home,1\nb,?\n")
    assert sorted(map(tuple, read_arff(spark, str(tmp_path / "x.arff")).collect())) == [("@home", 1), ("b", None)]


def test_long_chains_end_and_short_runs_raise(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    nodes = spark.range(301).select(F.col("id").alias("node"))
    assert connected_components(nodes, edges).where("component != 0").count() == 0
    with pytest.raises(RuntimeError):
        pagerank(edges.limit(3).select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1.0).alias("weight")), max_iter=1)


def test_answer_speed_and_comment_depth(spark, odd):
    posts = {}
    for r in read_table(spark, odd, "posts").collect():
        if r._Id not in posts or r._LastActivityDate > posts[r._Id]._LastActivityDate:
            posts[r._Id] = r
    users = {r._Id: r._Reputation for r in read_table(spark, odd, "forum_users").collect()}
    first = {}
    for r in posts.values():
        q = posts.get(r._ParentId)
        if r._PostTypeId == 2 and q and q._PostTypeId == 1:
            first[q._Id] = min(first.get(q._Id, (dt.datetime.max, 0, 0)), (r._CreationDate, r._Id, r._OwnerUserId), key=lambda x: x[:2])
    bands = {}
    for q, (at, _, owner) in first.items():
        if owner in users:
            bands.setdefault(len(str(max(users[owner], 1))) - 1, []).append((at - posts[q]._CreationDate).total_seconds() / 3600)
    got = {r.band: (r.questions, r.median_hours) for r in forum.answer_speed_by_reputation_band(spark, odd).collect()}
    assert got == {b: (len(h), pytest.approx(median(h))) for b, h in bands.items()}
    comments = {r._Id: r for r in read_table(spark, odd, "post_comments").collect()}.values()
    drawn = {p: [c._UserId for c in comments if c._PostId == p] for p in posts}
    assert {r._PostId: (r.comments, r.commenters) for r in forum.comment_thread_depth(spark, odd).collect()} == {
        p: (len(u), len(set(u) - {None})) for p, u in drawn.items()}


def test_monthly_tone_averages_to_the_overall_tone(spark, sf001):
    months = (forum.tag_sentiment_monthly(spark, sf001).groupBy("_Tags")
              .agg((F.sum(F.col("questions") * F.col("average_compound")) / F.sum("questions")).alias("mean")))
    overall = {r._Tags: r.average_compound for r in forum.question_sentiment_by_tag(spark, sf001).collect()}
    assert {r._Tags: pytest.approx(r.mean) for r in months.collect()} == overall


def test_character_references_agree_with_the_html_standard(spark):
    import html

    from forumspark.functions.html import strip_html
    texts = [f"a&#{n};b" for n in range(128, 160)] + ["&#x96;", "&amp;lt;&nbsp;&eacute;&quot;&gt;", "&unknown; &#150 x"]
    got = [r.t for r in spark.createDataFrame(list(enumerate(texts)), "i int, x string").orderBy("i").select(strip_html("x").alias("t")).collect()]
    assert got[:-1] == [html.unescape(t) for t in texts[:-1]]
