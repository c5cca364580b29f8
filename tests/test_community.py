"""Sentiment words, question routing, newcomers and scenarios against plain Python over a table with odd rows."""

import datetime as dt
import os
import string
from collections import defaultdict

import pytest
from forumspark.plans import common, scenarios
from tests.forum_tables import near


def reception(posts, comments, compound):
    """(year, tone) -> newcomers and how many of them returned."""
    first, last = {}, {}
    for p in posts:
        if p["_OwnerUserId"] is not None:
            key = p["_CreationDate"], p["_Id"]
            first[p["_OwnerUserId"]] = min(first.get(p["_OwnerUserId"], (key, p)), (key, p), key=lambda x: x[0])
            last[p["_OwnerUserId"]] = max(last.get(p["_OwnerUserId"], p["_CreationDate"]), p["_CreationDate"])
    on = defaultdict(list)
    for c in comments:
        on[c["_PostId"]].append(c)
    out = defaultdict(lambda: [0, 0])
    for user, ((asked, question), post) in first.items():
        if post["_PostTypeId"] == 1:
            end = asked + dt.timedelta(days=7)
            heard = [compound[c["_Id"]] for c in on[question] if c["_CreationDate"] <= end and c["_UserId"] != user]
            balance = sum((x > 0.05) - (x < -0.05) for x in heard)
            tone = "none" if not heard else "negative" if balance < 0 else "positive" if balance > 0 else "neutral"
            out[asked.year, tone][0] += 1
            out[asked.year, tone][1] += last[user] > end
    return {k: tuple(v) for k, v in out.items()}


def scenario_rows(t):
    """Every result's groups with their compound scores."""
    groups = defaultdict(list)
    for i in t.questions:
        for tag in t.top_tags(i):
            groups[2, "questions", tag, None].append(t.post_compound[i])
    by_user = defaultdict(list)
    for i, a in t.answers.items():
        for tag in t.top_tags(a._ParentId):
            groups[2, "answers", tag, None].append(t.post_compound[i])
            if a._OwnerUserId is not None:
                by_user[tag, a._OwnerUserId].append(t.post_compound[i])
    for i, c in t.comments.items():
        for tag in t.top_tags(c._PostId):
            groups[3, "question_comments", tag, None].append(t.comment_compound[i])
        if c._PostId in t.answers:
            for tag in t.top_tags(t.answers[c._PostId]._ParentId):
                groups[3, "answer_comments", tag, None].append(t.comment_compound[i])
    for tag in t.counts:
        best = sorted((k for k in by_user if k[0] == tag), key=lambda k: (-len(by_user[k]), k[1]))[:50]
        groups.update({(4, "experts", *k): by_user[k] for k in best if k[1] in t.users})
    top = {u._Id for u in sorted(t.users.values(), key=lambda u: (-u._Reputation, u._Id))[:100]}
    for i, p in t.posts.items():
        groups[5, "overall", None, None].append(t.post_compound[i])
        if p._OwnerUserId in top:
            groups[5, "reputation_experts", None, p._OwnerUserId].append(t.post_compound[i])
    want = {k: (len(v), sum(v) / len(v)) for k, v in groups.items()}
    return want | {(1, "top_tags", tag, None): (n, None) for tag, n in t.counts.items()}


def test_all_scenarios(spark, odd, tables, tmp_path, monkeypatch):
    passes = []
    score = common.score_text
    monkeypatch.setattr(common, "score_text", lambda docs, key, text, *a, **k: passes.append(text) or score(docs, key, text, *a, **k))
    got = {(r.scenario, r.result, r._Tags, r.UserId): (r["items"], r.average_compound)
           for r in scenarios.run_scenarios(spark, odd, reports=str(tmp_path)).collect()}
    want = scenario_rows(tables)
    assert set(got) == set(want)
    assert all(got[k][0] == n and near(got[k][1], mean) for k, (n, mean) in want.items())
    assert sorted(passes) == ["_Body", "_Text"]
    for name in ("expert_sentiment", "overall_sentiment"):
        files = [f for _, _, names in os.walk(tmp_path / name) for f in names if f.endswith(".csv")]
        assert len(files) == 1


def test_one_scenario_by_number(spark, odd, tables, monkeypatch):
    monkeypatch.setattr(common, "score_text", None)  # counting tags scores nothing
    rows = scenarios.run_scenarios(spark, odd, 1).collect()
    assert {r._Tags: r["items"] for r in rows} == tables.counts
    with pytest.raises(ValueError):
        scenarios.run_scenarios(spark, odd, 6)


# --------------------------------------------------------- threads and migration
