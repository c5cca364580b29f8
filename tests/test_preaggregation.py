"""Queries that pre-aggregate before a join agree with joining first."""

import os

from pyspark.sql import functions as F

from forumspark.plans import forum
from forumspark.plans.common import Forum


def _close(a, b):
    return a is None and b is None or abs(a - b) <= 1e-9


def test_reputation_band_matches_join_first(spark, odd):
    got = {r.band: r for r in forum.sentiment_by_reputation_band(spark, odd).collect()}
    f = Forum(spark, odd)
    users = f.users.select(F.col("_Id").alias("_UId"), "_Reputation")
    rows = f.current.select("_Id", "_OwnerUserId").join(users, F.col("_OwnerUserId") == F.col("_UId")).join(f.post_scores(), "_Id")
    band = F.when(F.col("_Reputation") >= 1, F.floor(F.log10(F.col("_Reputation").cast("double")))).otherwise(0).cast("int")
    want = {r.band: r for r in rows.groupBy(band.alias("band")).agg(
        F.countDistinct("_OwnerUserId").alias("users"), F.count(F.lit(1)).alias("posts"),
        F.avg("compound").alias("average_compound"), F.avg("positive").alias("average_positive")).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.users, g.posts) == (w.users, w.posts)
        assert _close(g.average_compound, w.average_compound) and _close(g.average_positive, w.average_positive)


def test_comment_type_matches_join_first(spark, odd):
    got = {r._PostTypeId: r for r in forum.comment_sentiment_by_post_type(spark, odd).collect()}
    f = Forum(spark, odd)
    posts = f.current.select(F.col("_Id").alias("_PId"), "_PostTypeId")
    rows = f.comments.select("_Id", "_PostId").join(f.comment_scores(), "_Id").join(posts, F.col("_PostId") == F.col("_PId"))
    want = {r._PostTypeId: r for r in rows.groupBy("_PostTypeId").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("negative").alias("average_negative")).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].comments == w.comments and _close(got[k].average_negative, w.average_negative)


def test_commenter_estimate_within_five_percent(spark, sf001):
    got = {r._Tags: r.commenters for r in forum.approx_distinct_commenters_per_tag(spark, sf001).collect()}
    f = Forum(spark, sf001)
    from forumspark.operators.tags import distinct_question_tags
    q = distinct_question_tags(f.current).select(F.col("_Id").alias("_QId"), "_Tags")
    exact = {r._Tags: r.n for r in f.comments.where(F.col("_UserId").isNotNull())
             .join(q, F.col("_PostId") == F.col("_QId")).groupBy("_Tags")
             .agg(F.countDistinct("_UserId").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[t] - n) <= 0.05 * n for t, n in exact.items())


def test_accepted_vs_other_matches_join_first(spark, odd):
    got = {r._Tags: r for r in forum.accepted_vs_other_answer_sentiment(spark, odd).collect()}
    f = Forum(spark, odd)
    from forumspark.operators.tags import distinct_question_tags
    cur = f.current
    q = (distinct_question_tags(cur, ["_AcceptedAnswerId"]).join(f.top_tags().select("_Tags"), "_Tags", "left_semi")
         .select(F.col("_Id").alias("_QId"), "_Tags", "_AcceptedAnswerId"))
    answers = cur.where(F.col("_PostTypeId") == 2).select("_Id", "_ParentId").join(f.post_scores(), "_Id")
    rows = answers.join(q, F.col("_ParentId") == F.col("_QId")).withColumn(
        "_acc", F.coalesce(F.col("_AcceptedAnswerId") == F.col("_Id"), F.lit(False)))
    want = {r._Tags: r for r in rows.groupBy("_Tags").agg(
        F.sum(F.when(F.col("_acc"), 1).otherwise(0)).alias("a"), F.sum(F.when(~F.col("_acc"), 1).otherwise(0)).alias("o"),
        F.avg(F.when(F.col("_acc"), F.col("compound"))).alias("ac"),
        F.avg(F.when(~F.col("_acc"), F.col("compound"))).alias("oc")).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.accepted_answers, g.other_answers) == (w.a, w.o)
        assert _close(g.accepted_compound, w.ac) and _close(g.other_compound, w.oc)


def test_comment_tag_sums_match_row_level_join(spark, odd):
    from forumspark.operators import threads
    f = Forum(spark, odd)
    scores = f.comment_scores()
    q_rows = threads.comments_on(f.comments, threads.questions_with_tags(f.current, f.top_tags(), with_body=False))
    a_rows = threads.comments_on(f.comments, threads.answers_for_tags(f.current, f.top_tags(), ["_Id"]))
    for rows, fn in [(q_rows, forum.question_comment_sentiment_by_tag), (a_rows, forum.answer_comment_sentiment_by_tag)]:
        want = {r._Tags: r for r in rows.join(scores, "_Id").groupBy("_Tags").agg(
            F.avg("compound").alias("average_compound"), F.avg("neutral").alias("average_neutral")).collect()}
        got = {r._Tags: r for r in fn(spark, odd).collect()}
        assert set(got) == set(want)
        for k, w in want.items():
            assert _close(got[k].average_compound, w.average_compound) and _close(got[k].average_neutral, w.average_neutral)
