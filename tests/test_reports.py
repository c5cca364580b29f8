"""Sentiment reports, table reports and appended comments against plain Python over a table with odd rows."""

import datetime as dt
import os
import statistics
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from forumspark.operators.features import BEAN_FEATURES
from forumspark.operators.versions import POST_COLUMNS
from forumspark.plans import beans, forum, profile
from tests.forum_tables import near, tags_of


def question_tag_rows(tables):
    return [(i, t) for i in tables.questions for t in tables.top_tags(i)]


def test_posts_with_sentiment_keep_their_columns(spark, odd, tables):
    got = {r._Id: r for r in forum.posts_with_sentiment(spark, odd).collect()}
    assert set(got) == set(tables.posts)
    for i, r in got.items():
        assert all(r[c] == tables.posts[i][c] for c in POST_COLUMNS if c != "_Body")
        assert r.compound == tables.post_compound[i]
        assert (r.overall_is_positive, r.overall_is_negative) == (int(r.compound > 0.05), int(r.compound < -0.05))


def test_polarity_flags_are_strict(spark):
    from forumspark.operators.sentiment import polarity_flags
    rows = spark.createDataFrame([(0.05,), (0.0501,), (-0.05,), (-0.0501,), (0.0,)], "compound double")
    assert [tuple(r) for r in rows.select(*polarity_flags()).collect()] == [(0, 0), (1, 0), (0, 0), (0, 1), (0, 0)]


def test_polarity_ranking(spark, odd, tables):
    by_tag = defaultdict(list)
    for i, t in question_tag_rows(tables):
        by_tag[t].append(tables.post_compound[i])
    means = {t: statistics.fmean(v) for t, v in by_tag.items()}
    got = sorted(forum.tag_polarity_ranking(spark, odd).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(means) + 1))
    assert {r._Tags for r in got} == set(means) and all(near(r.average_compound, means[r._Tags]) for r in got)
    assert got == sorted(got, key=lambda r: (-r.average_compound, r._Tags))


@pytest.mark.parametrize("cap", [25, 1200])
def test_trial_run_takes_the_first_rows(spark, odd, tables, monkeypatch, cap):
    monkeypatch.setattr(forum, "TRIAL_ROWS", cap)
    by_tag = defaultdict(list)
    for i, t in sorted(question_tag_rows(tables))[:cap]:
        by_tag[t].append(tables.post_compound[i])
    got = {r._Tags: r.average_compound for r in forum.capped_question_sentiment_by_tag(spark, odd).collect()}
    assert set(got) == set(by_tag) and all(near(got[t], statistics.fmean(v)) for t, v in by_tag.items())


def test_monthly_trend(spark, odd, tables):
    months = defaultdict(list)
    for i, p in {**tables.questions, **tables.answers}.items():
        month = p._CreationDate and p._CreationDate.date().replace(day=1)
        months[month, p._PostTypeId].append(tables.post_compound[i])
    got = {(r.month, r._PostTypeId): r for r in forum.monthly_sentiment_trend(spark, odd).collect()}
    assert set(got) == set(months)
    for k, v in months.items():
        assert got[k].posts == len(v) and near(got[k].average_compound, statistics.fmean(v))


@pytest.mark.parametrize("n", [3, 100])
def test_negative_comment_hotspots(spark, odd, tables, n):
    every, negative = Counter(), Counter()
    for i, c in tables.comments.items():
        every[c._PostId] += 1
        negative[c._PostId] += tables.comment_compound[i] < -0.05
    best = sorted((p for p in negative if negative[p]), key=lambda p: (-negative[p], p is not None, p))[:n]
    got = forum.negative_comment_hotspots(spark, odd, n).collect()
    assert {tuple(r) for r in got} == {(p, every[p], negative[p], k) for k, p in enumerate(best, 1)}


def test_question_answer_gap(spark, odd, tables):
    answers = defaultdict(list)
    for i, p in tables.answers.items():
        if p._ParentId in tables.questions:
            answers[p._ParentId].append(tables.post_compound[i])
    got = {r._Id: r for r in forum.question_answer_sentiment_gap(spark, odd).collect()}
    assert set(got) == set(answers)
    for q, v in answers.items():
        r, own = got[q], tables.post_compound[q]
        assert r.answers == len(v) and r.question_compound == own
        assert near(r.answers_compound, statistics.fmean(v)) and near(r.gap, statistics.fmean(v) - own)


def test_estimated_latency_quantiles(spark, odd, tables):
    hours = defaultdict(list)
    for a in tables.answers.values():
        q = tables.questions.get(a._ParentId)
        for t in set(tables.top_tags(a._ParentId)) if q else ():
            hours[t].append((a._CreationDate - q._CreationDate) / dt.timedelta(hours=1))
    got = {r._Tags: r for r in forum.approx_answer_latency_quantiles(spark, odd).collect()}
    assert {t: r.answers for t, r in got.items()} == {t: len(v) for t, v in hours.items()}
    for t, v in hours.items():
        v.sort()
        for share, value in ((0.5, got[t].p50_hours), (0.9, got[t].p90_hours)):
            ranks = [k for k, x in enumerate(v, 1) if near(x, value)]
            assert ranks and min(abs(k - share * len(v)) for k in ranks) <= 1 + 0.01 * len(v)


def test_table_profile(spark, odd):
    names = {"int64": "bigint", "string": "string", "timestamp[us]": "timestamp_ntz", "double": "double", "bool": "boolean", "int32": "int"}
    want = set()
    for table in ("forum_users", "posts", "post_comments"):
        file = pq.ParquetFile(os.path.join(odd, f"{table}.parquet"))
        want |= {(table, k, f.name, names[str(f.type)], file.metadata.num_rows) for k, f in enumerate(file.schema_arrow, 1)}
    assert {tuple(r) for r in profile.forum_table_profile(spark, odd).collect()} == want


def test_arff_file_is_split_and_scaled(spark, tmp_path):
    """Forty made-up bean measurements."""
    header = ["@RELATION beans", "@ATTRIBUTE sample_id INTEGER", *[f"@ATTRIBUTE {c} REAL" for c in BEAN_FEATURES], "@ATTRIBUTE Class {A,B}", "@DATA"]
    values = {i: [float((i + 1) * (k + 3) % 17 + i / 7) for k in range(len(BEAN_FEATURES))] for i in range(40)}
    lines = [",".join(map(str, [i, *v, "AB"[i % 2]])) for i, v in values.items()]
    (tmp_path / "beans.arff").write_text("\n".join(header + lines) + "\n")
    out = beans.prepare_from_arff(spark, str(tmp_path / "beans.arff"), str(tmp_path / "out"))
    assert {tuple(r)[:2] for r in out["class_counts"].collect()} == {("A", 20), ("B", 20)}
    rows = out["scaled"].collect()
    assert Counter(r.split for r in rows) == {"train": 32, "test": 8} and {r.sample_id for r in rows} == set(values)
    for part in ("train", "test"):
        ids = [r.sample_id for r in rows if r.split == part]
        for k, c in enumerate(BEAN_FEATURES):
            mean, spread = (f([values[i][k] for i in ids]) for f in (statistics.fmean, statistics.pstdev))
            assert all(abs(r[c] - (values[r.sample_id][k] - mean) / spread) < 1e-9 for r in rows if r.split == part)


def test_classifiers_are_compared_on_the_same_rows(spark, sf001):
    got = {r.algorithm: r for r in beans.bean_classifier_comparison(spark, sf001).collect()}
    truth = {r.sample_id: r.Class for r in spark.read.parquet(os.path.join(sf001, "bean_samples.parquet")).collect()}
    predicted = {r.sample_id: r.predicted for r in beans.bean_classifier(spark, sf001).collect()}
    assert len(got) == 4 and {r.test_rows for r in got.values()} == {len(predicted)}
    right = sum(truth[i] == p for i, p in predicted.items())
    assert near(got["logistic_regression"].accuracy, right / len(predicted))
    f1 = []
    for c in {truth[i] for i in predicted}:
        both = sum(truth[i] == p == c for i, p in predicted.items())
        f1.append(2 * both / (sum(truth[i] == c for i in predicted) + sum(p == c for p in predicted.values())))
    assert near(got["logistic_regression"].macro_f1, statistics.fmean(f1))
    assert all(r.accuracy > 0.8 for r in got.values())
