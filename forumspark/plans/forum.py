"""Forum analyses over whole tables: tags, threads, sentiment and experts.

Each public function takes a session and a data folder holding the forum
tables (``posts``, ``post_comments``, ``forum_users``, ``badges``,
``lexicon``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumspark.functions.html import strip_html as strip_html_expr
from forumspark.operators import tags as tag_ops
from forumspark.operators import threads
from forumspark.operators.experts import four_means, top_per_group, top_users, vote_ratio as ratio
from forumspark.operators.membership import keep_likely
from forumspark.operators.quantiles import exact_median
from forumspark.operators.sentiment import SCORE_COLUMNS, polarity_flags
from forumspark.operators.versions import COMMENT_COLUMNS, POST_COLUMNS, current_posts
from forumspark.plans.common import TOP_TAGS, Forum
from forumspark.session import work_path
from forumspark.sources.tables import stored, write_csv_report, write_parquet

EXPERTS_PER_TAG = 50
TOP_USERS = 100
TRIAL_ROWS = 1200
# What links answers to answerers, questions and tags.
THREAD_FACTS = ["_PostTypeId", "_ParentId", "_OwnerUserId", "_Tags"]


# ---------------------------------------------------------------- versions

def posts_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post: the version with the latest ``_LastActivityDate``."""
    return Forum(spark, data_dir).current.select(*POST_COLUMNS)


def comments_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comment ``_Id``; repeated copies collapse."""
    return Forum(spark, data_dir).comments.select(*COMMENT_COLUMNS)


# -------------------------------------------------------------------- tags

def tag_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_Id`` and the parsed tag array of every current post."""
    return tag_ops.tag_arrays(Forum(spark, data_dir).current)


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag occurrence of each current post: ``_Id, _Tags``."""
    return tag_ops.explode_tags(Forum(spark, data_dir).current.select("_Id", "_Tags"))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every tag over all current posts."""
    return tag_ops.tag_counts(Forum(spark, data_dir).current)


def top_tags_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most used tags with counts, counts in millions and rank (the tag chart data)."""
    top = tag_ops.top_tags(Forum(spark, data_dir).current, TOP_TAGS)
    return top.select("_Tags", "counts", (F.col("counts") / 1e6).alias("posts_millions"), "rank")


def heavy_hitter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that make up at least 1% of all tag occurrences, with exact counts."""
    counts = tag_ops.tag_counts(Forum(spark, data_dir).current)
    total = counts.agg(F.sum("counts")).scalar()
    return counts.where(F.col("counts") >= total * F.lit(0.01)).select("_Tags", "counts")


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions carrying each unordered pair of distinct tags.

    Pairs are formed inside each question's row from its own tag list, then
    counted with map-side combining; no join is needed.
    """
    q = Forum(spark, data_dir).current.where(F.col("_PostTypeId") == 1)
    tags = F.array_sort(F.array_distinct(tag_ops.parse_tags("_Tags")))
    pairs = F.flatten(F.transform(
        tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                                       lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (q.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions")))


def tag_monthly_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New questions per tag and calendar month."""
    q = tag_ops.distinct_question_tags(Forum(spark, data_dir).current, ["_CreationDate"])
    return (q.select("_Tags", F.trunc(F.col("_CreationDate").cast("date"), "month").alias("month"))
            .groupBy("_Tags", "month").agg(F.count(F.lit(1)).alias("questions")))


# ----------------------------------------------------------------- threads

def posts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current questions and answers with the columns the analyses use."""
    return (Forum(spark, data_dir).current.where(F.col("_PostTypeId").isin(1, 2))
            .select("_Id", "_PostTypeId", "_ParentId", "_OwnerUserId", "_Tags", "_Body"))


def questions_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (current question, top-tag occurrence): ``_Id, _Body, _Tags``."""
    f = Forum(spark, data_dir)
    return threads.questions_with_tags(f.current, f.top_tags()).select("_Id", "_Body", "_Tags")


def answers_for_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (current answer, top-tag row of its question)."""
    f = Forum(spark, data_dir)
    return threads.answers_for_tags(f.current, f.top_tags()).select("_Id", "_Body", "_Tags", "_OwnerUserId")


def question_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments on top-tag questions, one row per (comment, question tag row)."""
    f = Forum(spark, data_dir)
    tagged = threads.questions_with_tags(f.current, f.top_tags(), with_body=False)
    return threads.comments_on(f.comments, tagged)


def answer_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments on answers, under the top tags of the answer's question."""
    f = Forum(spark, data_dir)
    tagged = threads.answers_for_tags(f.current, f.top_tags(), ["_Id"])
    return threads.comments_on(f.comments, tagged)


def capped_tagged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1200 question-tag rows by ``_Id`` then ``_Tags``, for a quick trial run."""
    f = Forum(spark, data_dir)
    rows = threads.questions_with_tags(f.current, f.top_tags()).select("_Id", "_Body", "_Tags")
    return threads.cap_rows(rows, TRIAL_ROWS, ["_Id", "_Tags"])


def accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts that some current post names as its accepted answer."""
    return threads.accepted_answers(Forum(spark, data_dir).current).select(*POST_COLUMNS)


def distinct_accepted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``_AcceptedAnswerId`` values over current posts, NULL counting as one."""
    return threads.distinct_values(Forum(spark, data_dir).current, "_AcceptedAnswerId")


def _answer_stats(current: DataFrame) -> DataFrame:
    """Per current question: ``answered`` and ``accepted`` flags (0/1).

    Answers are counted per parent with map-side combining, so a question that
    draws a large share of all answers stays one row per task; the accepted
    check joins on the answer's own (unique) id.
    """
    questions = current.where(F.col("_PostTypeId") == 1).select("_Id", "_Tags", "_AcceptedAnswerId")
    answers = current.where(F.col("_PostTypeId") == 2).select(
        F.col("_Id").alias("_AnswerId"), F.col("_ParentId").alias("_AnswerParent"))
    answered = answers.groupBy("_AnswerParent").agg(F.count(F.lit(1)).alias("_n"))
    accepted = (questions.join(answers, F.col("_AcceptedAnswerId") == F.col("_AnswerId"))
                .where(F.col("_AnswerParent") == F.col("_Id")).select(F.col("_Id").alias("_AccQ")))
    return (questions
            .join(answered, F.col("_Id") == F.col("_AnswerParent"), "left")
            .join(accepted, F.col("_Id") == F.col("_AccQ"), "left")
            .select("_Id", "_Tags",
                    F.when(F.col("_n").isNotNull(), 1).otherwise(0).alias("answered"),
                    F.when(F.col("_AccQ").isNotNull(), 1).otherwise(0).alias("accepted")))


def tag_answer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: questions, how many were answered and how many have an accepted answer."""
    per_q = (_answer_stats(Forum(spark, data_dir).current)
             .select("answered", "accepted",
                     F.explode(F.array_distinct(tag_ops.parse_tags("_Tags"))).alias("_Tags")))
    return (per_q.groupBy("_Tags").agg(
        F.count(F.lit(1)).alias("questions"), F.sum("answered").cast("bigint").alias("answered"),
        F.sum("accepted").cast("bigint").alias("accepted"))
        .withColumn("answered_share", F.col("answered") / F.col("questions")))


def unanswered_questions_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: open questions (no ``_ClosedDate``) that no current answer replies to."""
    cur = Forum(spark, data_dir).current
    # Distinct parents first: a question with many answers becomes one row
    # before the anti-join, whose right side adaptive skew handling cannot split.
    answered = cur.where(F.col("_PostTypeId") == 2).select(F.col("_ParentId").alias("_P")).distinct()
    open_q = (cur.where((F.col("_PostTypeId") == 1) & F.col("_ClosedDate").isNull())
              .join(answered, F.col("_Id") == F.col("_P"), "left_anti"))
    return (tag_ops.distinct_question_tags(open_q).groupBy("_Tags")
            .agg(F.count(F.lit(1)).alias("unanswered")))


def accepted_answer_latency_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: questions with an accepted answer and the median hours until that answer."""
    cur = Forum(spark, data_dir).current
    questions = cur.where(F.col("_PostTypeId") == 1).select(
        "_Id", "_Tags", "_AcceptedAnswerId", F.col("_CreationDate").alias("_QAt"))
    answers = cur.where(F.col("_PostTypeId") == 2).select(
        F.col("_Id").alias("_AnswerId"), F.col("_ParentId").alias("_AnswerParent"),
        F.col("_CreationDate").alias("_AAt"))
    hours = ((F.unix_micros(F.col("_AAt").cast("timestamp")) - F.unix_micros(F.col("_QAt").cast("timestamp")))
             / F.lit(3.6e9))
    acc = (questions.join(answers, F.col("_AcceptedAnswerId") == F.col("_AnswerId"))
           .where(F.col("_AnswerParent") == F.col("_Id"))
           .select("_Id", "_Tags", hours.alias("hours")))
    per_tag = acc.select("hours", F.explode(F.array_distinct(tag_ops.parse_tags("_Tags"))).alias("_Tags"))
    med = exact_median(per_tag, "_Tags", "hours")
    return med.select("_Tags", F.col("n").alias("accepted"), F.col("median").alias("median_hours"))


def approx_answer_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top tag: answers and approximate median and 90th percentile of hours to each answer.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/10000 of the count), so a hot tag costs no more memory than a cold one.
    """
    f = Forum(spark, data_dir)
    cur = f.current
    top = f.top_tags().select("_Tags")
    q = (tag_ops.distinct_question_tags(cur, ["_CreationDate"])
         .join(top, "_Tags", "left_semi")
         .select(F.col("_Id").alias("_QId"), "_Tags", F.col("_CreationDate").alias("_QAt")))
    a = cur.where(F.col("_PostTypeId") == 2).select("_ParentId", F.col("_CreationDate").alias("_AAt"))
    hours = ((F.unix_micros(F.col("_AAt").cast("timestamp")) - F.unix_micros(F.col("_QAt").cast("timestamp")))
             / F.lit(3.6e9))
    rows = a.join(q, F.col("_ParentId") == F.col("_QId")).select("_Tags", hours.alias("h"))
    pct = F.percentile_approx("h", [0.5, 0.9], 10000)
    return (rows.groupBy("_Tags").agg(F.count(F.lit(1)).alias("answers"), pct.alias("_q"))
            .select("_Tags", "answers", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")))


# --------------------------------------------------------------- sentiment

def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of every current post body: ``_Id, text``."""
    return Forum(spark, data_dir).current.select("_Id", strip_html_expr("_Body").alias("text"))


def post_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every current post body."""
    return Forum(spark, data_dir).post_scores().select("_Id", *SCORE_COLUMNS)


def comment_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every comment text, with the post it belongs to."""
    f = Forum(spark, data_dir)
    return (f.comments.select("_Id", "_PostId").join(f.comment_scores(), "_Id")
            .select("_Id", "_PostId", *SCORE_COLUMNS))


def _with_sentiment(posts: DataFrame, scores: DataFrame) -> DataFrame:
    return posts.join(scores, "_Id").select(*POST_COLUMNS, *SCORE_COLUMNS, *polarity_flags())


def posts_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current post with its four scores and the two polarity flags."""
    f = Forum(spark, data_dir)
    return _with_sentiment(f.current, f.post_scores())


def scored_accepted_answers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Accepted answers with all post columns and their scores, saved as Parquet.

    The table is written as the newest version of ``output``, by default a new
    folder named PostsWithSentiment under the shared checkpoint folder, and read
    back.  Other posts are dropped where they are read, so neither scored nor
    shuffled, but for a few that the filter of accepted ids lets through.
    """
    f = Forum(spark, data_dir)
    # Ids that any version accepts: the current versions decide among them below.
    named = f.posts.where(F.col("_AcceptedAnswerId").isNotNull()).select("_AcceptedAnswerId")
    rows = keep_likely(f.posts, "_Id", named)
    accepted = f.current.where(F.col("_AcceptedAnswerId").isNotNull()).select(F.col("_AcceptedAnswerId").alias("_Accepted"))
    answers = current_posts(rows).join(accepted, F.col("_Id") == F.col("_Accepted"), "left_semi")
    return write_parquet(_with_sentiment(answers, f.post_scores(rows=rows)), output or work_path(spark, "PostsWithSentiment"))


def _tag_means(rows: DataFrame) -> DataFrame:
    return rows.groupBy("_Tags").agg(*four_means())


def _question_rows(f: Forum) -> DataFrame:
    tagged = threads.questions_with_tags(f.current, f.top_tags(), with_body=False)
    return tagged.join(f.post_scores(F.col("_PostTypeId") == 1), "_Id")


def _answer_rows(f: Forum, extra: list[str] | None = None) -> DataFrame:
    """(answer, top-tag) rows with the answer's scores; scores meet answers before the tag join."""
    cur = f.current
    answers = cur.where(F.col("_PostTypeId") == 2).join(f.post_scores(F.col("_PostTypeId") == 2), "_Id")
    cols = ["_Id", "_OwnerUserId", *SCORE_COLUMNS] + (extra or [])
    return threads.answers_for_tags(cur, f.top_tags(), cols, answers=answers)


def _answer_tag_sums(f: Forum, by_owner: bool, owners: DataFrame | None = None) -> DataFrame:
    """Answer score sums per (top-tag row of the parent question[, answer owner]).

    Answers are summed per parent question (and owner) before they meet the
    question's tag rows, so a question drawing a large share of all answers
    arrives at that join as one row per owner.  A repeated top tag on a
    question repeats its sums, as each (answer, tag) row counts once.  With a
    short list of ``owners``, only their answers are scored.
    """
    cur = f.current
    rows = None if owners is None else f.posts.join(F.broadcast(owners), "_OwnerUserId", "left_semi")
    keys = ["_ParentId"] + (["_OwnerUserId"] if by_owner else [])
    answers = (cur.where(F.col("_PostTypeId") == 2).select("_Id", "_ParentId", "_OwnerUserId")
               .join(f.post_scores(F.col("_PostTypeId") == 2, rows), "_Id"))
    per_parent = answers.groupBy(*keys).agg(*_score_sums())
    q = (threads.questions_with_tags(cur, f.top_tags(), with_body=False)
         .select(F.col("_Id").alias("_QId"), "_Tags"))
    return per_parent.join(q, F.col("_ParentId") == F.col("_QId"))


def question_sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment of question bodies for each of the 20 most used tags."""
    return _tag_means(_question_rows(Forum(spark, data_dir)))


def answer_sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment of answer bodies per top tag, an answer taking its question's tags."""
    rows = _answer_tag_sums(Forum(spark, data_dir).with_facts(*THREAD_FACTS), by_owner=False)
    return rows.groupBy("_Tags").agg(*_means_from_sums())


def _comment_sums_per_post(f: Forum) -> DataFrame:
    """Comment score sums per commented post: ``_PostId``, ``_sum_*`` and ``_rows``."""
    return (f.comments.select("_Id", "_PostId").join(f.comment_scores(), "_Id")
            .groupBy("_PostId").agg(*_score_sums()))


def _resum(df: DataFrame, key) -> DataFrame:
    cols = [c for c in df.columns if c.startswith("_sum_")] + ["_rows"]
    return df.groupBy(key).agg(*[F.sum(c).alias(c) for c in cols])


def question_comment_sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment of comments on questions, per top tag of the question.

    Comment scores are summed per post before the join with the question's
    tag rows, so a post with many comments arrives there as one row.
    """
    f = Forum(spark, data_dir)
    q = (threads.questions_with_tags(f.current, f.top_tags(), with_body=False)
         .select(F.col("_Id").alias("_QId"), "_Tags"))
    rows = _comment_sums_per_post(f).join(q, F.col("_PostId") == F.col("_QId"))
    return rows.groupBy("_Tags").agg(*_means_from_sums())


def answer_comment_sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment of comments on answers, per top tag of the answer's question.

    Sums per answer are rolled up to the answer's question through a join on
    the answer's own id, then meet the question's tag rows once per question.
    """
    f = Forum(spark, data_dir).with_facts(*THREAD_FACTS)
    cur = f.current
    answers = cur.where(F.col("_PostTypeId") == 2).select(F.col("_Id").alias("_AId"), "_ParentId")
    per_question = _resum(_comment_sums_per_post(f).join(answers, F.col("_PostId") == F.col("_AId")), "_ParentId")
    q = (threads.questions_with_tags(cur, f.top_tags(), with_body=False)
         .select(F.col("_Id").alias("_QId"), "_Tags"))
    rows = per_question.join(q, F.col("_ParentId") == F.col("_QId"))
    return rows.groupBy("_Tags").agg(*_means_from_sums())


def tag_polarity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top tags ranked by the mean compound sentiment of their questions (the polarity chart)."""
    means = _tag_means(_question_rows(Forum(spark, data_dir)))
    w = Window.orderBy(F.desc("average_compound"), F.asc("_Tags"))
    return means.select("_Tags", "average_compound", F.row_number().over(w).cast("int").alias("rank"))


def capped_question_sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question sentiment per top tag over only the first 1200 question-tag rows (a trial run)."""
    f = Forum(spark, data_dir)
    tagged = threads.questions_with_tags(f.current, f.top_tags(), with_body=False)
    capped = stored(threads.cap_rows(tagged, TRIAL_ROWS, ["_Id", "_Tags"]), "trial-rows")
    # At most TRIAL_ROWS ids: only their texts are scored.
    rows = f.posts.join(F.broadcast(capped.select("_Id").distinct()), "_Id", "left_semi")
    return _tag_means(capped.join(f.post_scores(rows=rows), "_Id"))


def overall_summary(scored: DataFrame) -> DataFrame:
    """One row: the mean scores, posts on either side of neutral, and all posts."""
    return scored.agg(*four_means(),
                      F.sum(F.when(F.col("compound") > 0.05, 1).otherwise(0)).cast("bigint").alias("total_positive"),
                      F.sum(F.when(F.col("compound") < -0.05, 1).otherwise(0)).cast("bigint").alias("total_negative"),
                      F.count(F.lit(1)).alias("total_count"))


def overall_sentiment_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row of sentiment over all current posts, also written as a one-file CSV report."""
    report = overall_summary(Forum(spark, data_dir).post_scores())
    return write_csv_report(report, output or work_path(spark, "overall_sentiment"))


def sampled_overall_sentiment(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """Mean compound sentiment estimated from a uniform sample of about 1% of current posts.

    Posts are chosen by a seeded hash of ``_Id``, so every version of a post
    falls on the same side and only the sample's bodies are scored.  The
    sample holds at least 30 posts, or all of them when there are fewer.
    """
    f = Forum(spark, data_dir)
    from forumspark.operators.versions import latest_versions
    keys = latest_versions(f.posts).select("_Id")
    n = keys.count()
    buckets = 1_000_000
    frac = 1.0 if n <= 30 else min(1.0, max(fraction, 30.0 / n))

    def chosen(fr):
        return F.pmod(F.xxhash64(F.col("_Id"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fr * buckets))

    # The hash sample is sized on the narrow key table; it is widened until it
    # holds at least 30 posts.
    while frac < 1.0 and keys.where(chosen(frac)).count() < 30:
        frac = min(1.0, frac * 1.25)
    scores = f.post_scores(chosen(frac) if frac < 1.0 else None)
    agg = scores.agg(F.count(F.lit(1)).alias("sample_size"), F.avg("compound").alias("estimate"),
                     F.stddev_samp("compound").alias("_sd"))
    err = F.lit(0.0) if frac >= 1.0 else F.coalesce(F.col("_sd") / F.sqrt(F.col("sample_size")), F.lit(0.0))
    return agg.select("sample_size", "estimate", err.alias("std_error"))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean compound sentiment of questions and answers per creation month and post type."""
    f = Forum(spark, data_dir)
    typed = F.col("_PostTypeId").isin(1, 2)
    rows = f.current.where(typed).select("_Id", "_PostTypeId", "_CreationDate").join(f.post_scores(typed), "_Id")
    return (rows.groupBy(F.trunc(F.col("_CreationDate").cast("date"), "month").alias("month"), "_PostTypeId")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("compound").alias("average_compound")))


def accepted_vs_other_answer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top tag: counts and mean compound of accepted answers versus other answers.

    An answer is flagged as accepted by a join on its own (unique) id, and the
    answers are then summed per (question, flag), so a question drawing a large
    share of all answers meets the tag rows as at most two rows.
    """
    f = Forum(spark, data_dir)
    cur = f.current
    acc = (cur.where((F.col("_PostTypeId") == 1) & F.col("_AcceptedAnswerId").isNotNull())
           .select(F.col("_AcceptedAnswerId").alias("_AccId"), F.col("_Id").alias("_AccQ")))
    answers = (cur.where(F.col("_PostTypeId") == 2).select("_Id", "_ParentId")
               .join(f.post_scores(F.col("_PostTypeId") == 2), "_Id")
               .join(acc, (F.col("_Id") == F.col("_AccId")) & (F.col("_ParentId") == F.col("_AccQ")), "left")
               .withColumn("_acc", F.col("_AccId").isNotNull()))
    per_q = answers.groupBy("_ParentId", "_acc").agg(F.count(F.lit(1)).alias("_n"), F.sum("compound").alias("_s"))
    q = (tag_ops.distinct_question_tags(cur).join(f.top_tags().select("_Tags"), "_Tags", "left_semi")
         .select(F.col("_Id").alias("_QId"), "_Tags"))
    rows = per_q.join(q, F.col("_ParentId") == F.col("_QId"))
    n_acc = F.sum(F.when(F.col("_acc"), F.col("_n")))
    n_other = F.sum(F.when(~F.col("_acc"), F.col("_n")))
    return rows.groupBy("_Tags").agg(
        F.coalesce(n_acc, F.lit(0)).cast("bigint").alias("accepted_answers"),
        F.coalesce(n_other, F.lit(0)).cast("bigint").alias("other_answers"),
        (F.sum(F.when(F.col("_acc"), F.col("_s"))) / n_acc).alias("accepted_compound"),
        (F.sum(F.when(~F.col("_acc"), F.col("_s"))) / n_other).alias("other_compound"))


def negative_comment_hotspots(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The 100 posts that drew the most negative comments (compound < -0.05)."""
    f = Forum(spark, data_dir)
    rows = f.comments.select("_Id", "_PostId").join(f.comment_scores(), "_Id")
    per_post = rows.groupBy("_PostId").agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum(F.when(F.col("compound") < -0.05, 1).otherwise(0)).cast("bigint").alias("negative_comments"))
    top = (per_post.where(F.col("negative_comments") > 0)
           .orderBy(F.desc("negative_comments"), F.asc("_PostId")).limit(n))
    w = Window.orderBy(F.desc("negative_comments"), F.asc("_PostId"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def question_answer_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answered question: its compound, its answers' mean compound and the gap."""
    f = Forum(spark, data_dir)
    cur = f.current
    a = (cur.where(F.col("_PostTypeId") == 2).select("_Id", "_ParentId")
         .join(f.post_scores(F.col("_PostTypeId") == 2), "_Id")
         .groupBy("_ParentId").agg(F.count(F.lit(1)).alias("answers"),
                                   F.avg("compound").alias("answers_compound")))
    q = (cur.where(F.col("_PostTypeId") == 1).select("_Id")
         .join(f.post_scores(F.col("_PostTypeId") == 1), "_Id")
         .select("_Id", F.col("compound").alias("question_compound")))
    return (q.join(a, F.col("_Id") == F.col("_ParentId"))
            .select("_Id", "answers", "question_compound", "answers_compound",
                    (F.col("answers_compound") - F.col("question_compound")).alias("gap")))


def comment_sentiment_by_post_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment sentiment on questions, answers and other post types.

    Scores are summed per commented post first, so a post drawing a large
    share of all comments is one row when it meets the posts table.
    """
    f = Forum(spark, data_dir)
    per_post = (f.comments.select("_Id", "_PostId").join(f.comment_scores(), "_Id")
                .groupBy("_PostId").agg(*_score_sums()))
    posts = f.current.select(F.col("_Id").alias("_PId"), "_PostTypeId")
    rows = per_post.join(posts, F.col("_PostId") == F.col("_PId"))
    return rows.groupBy("_PostTypeId").agg(F.sum("_rows").alias("comments"), *_means_from_sums())


# ----------------------------------------------------------------- experts

def _answerer_sums(f: Forum, owners: DataFrame | None = None) -> DataFrame:
    rows = _answer_tag_sums(f, by_owner=True, owners=owners)
    owned = F.col("_OwnerUserId").isNotNull()
    return rows.groupBy("_Tags", "_OwnerUserId").agg(
        F.sum(F.when(owned, F.col("_rows")).otherwise(F.lit(0))).cast("bigint").alias("total_accepted_answers"),
        *_means_from_sums())


def answerer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (top tag, answerer): answer count and mean answer sentiment, ownerless group included.

    ``total_accepted_answers`` counts all of the answerer's answers under the
    tag (0 for the ownerless group); acceptance is not tested.
    """
    return _answerer_sums(Forum(spark, data_dir))


def top_answerers_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most active answerers of each top tag, with rank."""
    return _top_answerers(Forum(spark, data_dir))


def _top_answerers(f: Forum) -> DataFrame:
    cur = f.current
    # Answers are counted per (question, answerer) before they meet the
    # question's tag rows, so a question with many answers is a few rows there.
    per_q = (cur.where((F.col("_PostTypeId") == 2) & F.col("_OwnerUserId").isNotNull())
             .groupBy("_ParentId", "_OwnerUserId").agg(F.count(F.lit(1)).alias("_n")))
    q = (threads.questions_with_tags(cur, f.top_tags(), with_body=False)
         .select(F.col("_Id").alias("_QId"), "_Tags"))
    counts = (per_q.join(q, F.col("_ParentId") == F.col("_QId")).groupBy("_Tags", "_OwnerUserId")
              .agg(F.sum("_n").alias("total_accepted_answers")))
    return top_per_group(counts, "_Tags", "total_accepted_answers", "_OwnerUserId", EXPERTS_PER_TAG)


def _tag_experts(f: Forum) -> DataFrame:
    f = f.with_facts(*THREAD_FACTS)
    # The ranking needs counts only, so the few experts are found before any text is scored.
    best = F.broadcast(stored(_top_answerers(f).select("_Tags", "_OwnerUserId"), "tag-answerers"))
    top = _answerer_sums(f, best.select("_OwnerUserId").distinct()).join(best, ["_Tags", "_OwnerUserId"], "left_semi")
    users = f.users.select("_Id", "_DisplayName", "_UpVotes", "_DownVotes")
    return (top.join(users, F.col("_OwnerUserId") == F.col("_Id"))
            .select("_Tags", "_DisplayName", "_Id", "total_accepted_answers",
                    "average_positive", "average_negative", "average_neutral", "average_compound",
                    ratio().alias("UpVotesToDownVotes")))


def tag_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of each top tag's 50 most active answerers: count, mean sentiment, vote ratio."""
    return _tag_experts(Forum(spark, data_dir))


def tag_expert_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted means over each top tag's expert profiles; all NULL for a tag without experts."""
    f = Forum(spark, data_dir)
    cols = ["total_accepted_answers", "average_compound", "average_negative", "average_neutral",
            "average_positive", "UpVotesToDownVotes"]
    means = _tag_experts(f).groupBy("_Tags").agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])
    return f.top_tags().select("_Tags").join(means, "_Tags", "left")


def top_reputation_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 users with the highest reputation, ties by id."""
    return top_users(Forum(spark, data_dir).users, TOP_USERS)


def _top_user_ids(f: Forum) -> DataFrame:
    return F.broadcast(top_users(f.users, TOP_USERS))


def top_user_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current post owned by one of the 100 highest-reputation users."""
    f = Forum(spark, data_dir)
    top = _top_user_ids(f).select("UserId")
    return (f.current.join(top, F.col("_OwnerUserId") == F.col("UserId"))
            .select("_Id", "UserId", "_PostTypeId", "_Body"))


def vote_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's up votes over down votes, NULL for zero down votes."""
    return Forum(spark, data_dir).users.select("_Id", ratio().alias("UpVotesToDownVotes"))


def expert_report(scored: DataFrame, top: DataFrame, path: str) -> DataFrame:
    """Sentiment of each top user's posts, written as a one-file CSV report.

    ``scored`` has (_Id, _OwnerUserId) and the scores of current posts.
    """
    rows = scored.join(F.broadcast(top), F.col("_OwnerUserId") == F.col("UserId"))
    report = rows.groupBy("UserId", "_DisplayName").agg(
        *four_means(),
        F.sum(F.when(F.col("compound") > 0.05, 1).otherwise(0)).cast("bigint").alias("total_positive"),
        F.sum(F.when(F.col("compound") < -0.05, 1).otherwise(0)).cast("bigint").alias("total_negative"),
        F.avg(ratio()).alias("UpVotesToDownVotes"),
        F.count("_Id").alias("total_posts"))
    return write_csv_report(report, path, [F.desc("average_negative"), F.asc("UserId")])


def reputation_experts_report(spark: SparkSession, data_dir: str, output: str | None = None,
                              n_users: int = TOP_USERS) -> DataFrame:
    """Sentiment of the posts of the 100 highest-reputation users, written as a one-file CSV.

    Only the top users' posts are scored: the raw feed is filtered by a
    broadcast semi-join against the 100 ids before any text work.
    """
    f = Forum(spark, data_dir)
    top = F.broadcast(top_users(f.users, n_users))
    ids = top.select(F.col("UserId").alias("_TopId"))
    # Worked out once: who owns a post now, and in which version.
    owned = stored(f.current.select("_Id", "_OwnerUserId", "_LastActivityDate")
                   .join(ids, F.col("_OwnerUserId") == F.col("_TopId"), "left_semi"), "expert-posts")
    rows = f.posts.join(ids, F.col("_OwnerUserId") == F.col("_TopId"), "left_semi")
    scored = owned.select("_Id", "_OwnerUserId").join(f.post_scores(rows=rows, latest=owned), "_Id")
    return expert_report(scored, top, output or work_path(spark, "expert_sentiment"))


def user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post owner: mean sentiment of their current posts, polarity totals and post count."""
    f = Forum(spark, data_dir)
    rows = (f.current.where(F.col("_OwnerUserId").isNotNull()).select("_Id", "_OwnerUserId")
            .join(f.post_scores(F.col("_OwnerUserId").isNotNull()), "_Id"))
    return rows.groupBy(F.col("_OwnerUserId").alias("UserId")).agg(
        *four_means(),
        F.sum(F.when(F.col("compound") > 0.05, 1).otherwise(0)).cast("bigint").alias("total_positive"),
        F.sum(F.when(F.col("compound") < -0.05, 1).otherwise(0)).cast("bigint").alias("total_negative"),
        F.count(F.lit(1)).alias("total_posts"))


def _score_sums() -> list:
    """Per-group sums of the four scores and the row count, for means after a join."""
    return [F.sum(c).alias(f"_sum_{c}") for c in ("positive", "negative", "neutral", "compound")] + [
        F.count(F.lit(1)).alias("_rows")]


def _means_from_sums() -> list:
    return [(F.sum(f"_sum_{c}") / F.sum("_rows")).alias(f"average_{c}")
            for c in ("positive", "negative", "neutral", "compound")]


def sentiment_by_reputation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post sentiment by the owner's reputation band, floor(log10(reputation)).

    Scores are summed per owner before the join with users, so an owner with a
    large share of all posts arrives at the join as a single row.
    """
    f = Forum(spark, data_dir)
    per_owner = (f.current.where(F.col("_OwnerUserId").isNotNull()).select("_Id", "_OwnerUserId")
                 .join(f.post_scores(F.col("_OwnerUserId").isNotNull()), "_Id")
                 .groupBy("_OwnerUserId").agg(*_score_sums()))
    users = f.users.select(F.col("_Id").alias("_UId"), "_Reputation")
    rep = F.col("_Reputation")
    band = F.when(rep >= 1, F.floor(F.log10(rep.cast("double")))).otherwise(F.lit(0)).cast("int")
    rows = per_owner.join(users, F.col("_OwnerUserId") == F.col("_UId"))
    return rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("_rows").alias("posts"), *_means_from_sums())


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: questions, answers, comments, badges and the time of the latest post."""
    f = Forum(spark, data_dir)
    posts = f.current.where(F.col("_OwnerUserId").isNotNull()).groupBy(F.col("_OwnerUserId").alias("_U")).agg(
        F.sum(F.when(F.col("_PostTypeId") == 1, 1).otherwise(0)).cast("bigint").alias("questions"),
        F.sum(F.when(F.col("_PostTypeId") == 2, 1).otherwise(0)).cast("bigint").alias("answers"),
        F.max("_CreationDate").alias("last_post"))
    comments = (f.comments.where(F.col("_UserId").isNotNull()).groupBy(F.col("_UserId").alias("_CU"))
                .agg(F.count(F.lit(1)).alias("comments")))
    badges = (f.table("badges").groupBy(F.col("_UserId").alias("_BU"))
              .agg(F.count(F.lit(1)).alias("badges")))
    out = (f.users.select("_Id")
           .join(posts, F.col("_Id") == F.col("_U"), "left")
           .join(comments, F.col("_Id") == F.col("_CU"), "left")
           .join(badges, F.col("_Id") == F.col("_BU"), "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("_Id", F.coalesce("questions", zero).alias("questions"),
                      F.coalesce("answers", zero).alias("answers"),
                      F.coalesce("comments", zero).alias("comments"),
                      F.coalesce("badges", zero).alias("badges"), "last_post")


# ------------------------------------------------------------------ badges

def badge_counts_by_class_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badge awards and distinct holders per badge class and year."""
    b = Forum(spark, data_dir).table("badges")
    return b.groupBy("_Class", F.year("_Date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("awards"), F.countDistinct("_UserId").alias("holders"))


def tag_badge_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag-based badge: distinct holders and awards by class."""
    b = Forum(spark, data_dir).table("badges").where(F.col("_TagBased"))
    cls = lambda k: F.sum(F.when(F.col("_Class") == k, 1).otherwise(0)).cast("bigint")
    return b.groupBy("_Name").agg(F.countDistinct("_UserId").alias("holders"),
                                  cls(1).alias("gold"), cls(2).alias("silver"), cls(3).alias("bronze"))


def approx_distinct_commenters_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenters on the questions of each tag.

    One HyperLogLog sketch of commenter ids is built per post and the sketches
    are merged per tag, so a post with a large share of all comments is one
    small sketch at the join; the estimate's relative error is under 1%.
    """
    f = Forum(spark, data_dir)
    q = tag_ops.distinct_question_tags(f.current).select(F.col("_Id").alias("_QId"), "_Tags")
    sketches = (f.comments.where(F.col("_UserId").isNotNull())
                .groupBy("_PostId").agg(F.hll_sketch_agg("_UserId", 14).alias("_hll")))
    rows = sketches.join(q, F.col("_PostId") == F.col("_QId"))
    return rows.groupBy("_Tags").agg(F.hll_sketch_estimate(F.hll_union_agg("_hll")).alias("commenters"))


# ------------------------------------------------------- pace and intensity

def tag_sentiment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and their mean compound sentiment per top tag and creation month."""
    f = Forum(spark, data_dir)
    dates = f.current.select("_Id", F.trunc(F.col("_CreationDate").cast("date"), "month").alias("month"))
    return (_question_rows(f).select("_Id", "_Tags", "compound").join(dates, "_Id").groupBy("_Tags", "month")
            .agg(F.count(F.lit(1)).alias("questions"), F.avg("compound").alias("average_compound")))


def answer_speed_by_reputation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median hours to a question's first answer per band (power of ten) of the answerer's reputation."""
    f = Forum(spark, data_dir)
    cur = f.current
    first = (cur.where("_PostTypeId = 2").groupBy("_ParentId")
             .agg(F.min(F.struct("_CreationDate", "_Id", "_OwnerUserId")).alias("a")))
    asked = cur.where("_PostTypeId = 1").select(F.col("_Id").alias("_ParentId"), F.col("_CreationDate").alias("asked"))
    users = f.users.select(F.col("_Id").alias("_OwnerUserId"), "_Reputation")
    seconds = lambda c: F.unix_micros(F.col(c).cast("timestamp")) / 1e6
    rows = (first.select("_ParentId", "a._CreationDate", "a._OwnerUserId").join(asked, "_ParentId").join(users, "_OwnerUserId")
            .select(F.when(F.col("_Reputation") >= 1, F.length(F.col("_Reputation").cast("string")) - 1).otherwise(0).alias("band"),
                    ((seconds("_CreationDate") - seconds("asked")) / 3600).alias("hours")))
    return exact_median(rows, "band", "hours").select("band", F.col("n").alias("questions"), F.col("median").alias("median_hours"))


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and distinct commenters of every post."""
    f = Forum(spark, data_dir)
    drawn = f.comments.groupBy("_PostId").agg(F.count(F.lit(1)).alias("comments"), F.countDistinct("_UserId").alias("commenters"))
    posts = f.posts.select(F.col("_Id").alias("_PostId")).distinct()
    zero = F.lit(0).cast("bigint")
    return posts.join(drawn, "_PostId", "left").select("_PostId", F.coalesce("comments", zero).alias("comments"), F.coalesce("commenters", zero).alias("commenters"))
