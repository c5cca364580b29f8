"""Plan shape: native scoring, bounded broadcasts, per-group limits, pruned scans."""

from forumspark.plans import forum


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python(spark, sf001):
    plan = _plan(forum.post_sentiment_scores(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastExchange" in plan


def test_tag_join_broadcasts_top_tags(spark, sf001):
    plan = forum.questions_with_tags(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_top_answerers_use_group_limit(spark, sf001):
    plan = forum.top_answerers_per_tag(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_tag_count_reads_only_needed_columns(spark, sf001):
    plan = forum.tag_counts(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "_Body" not in scan and "_Tags" in scan


def test_type_filter_reaches_the_scoring_scan(spark, sf001):
    plan = forum.question_sentiment_by_tag(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "_Body" in line]
    assert scans and all("EqualTo(_PostTypeId,1)" in s for s in scans)
