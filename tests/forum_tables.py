"""The forum tables of one folder in memory, for plain-Python versions of the analyses."""

from collections import Counter

from forumspark.functions.html import strip_html
from forumspark.plans.common import Forum


def near(a, b):
    return a is None and b is None or abs(a - b) < 1e-9


def tags_of(packed):
    if not packed:
        return []
    return packed.removeprefix("<").removesuffix(">").split("><")


class Tables:
    """The forum's current posts and comments, and their compound scores, in memory."""

    def __init__(self, spark, folder):
        f = Forum(spark, folder)
        self.posts = {}
        for r in f.posts.drop("_Body").collect():
            if r._Id not in self.posts or r._LastActivityDate > self.posts[r._Id]._LastActivityDate:
                self.posts[r._Id] = r
        self.comments = {r._Id: r for r in f.table("post_comments").drop("_Text").collect()}
        self.users = {r._Id: r for r in f.users.collect()}
        self.lexicon = {r.token: r.valence for r in f.lexicon.collect()}
        self.texts = {r._Id: r.text for r in f.current.select("_Id", strip_html("_Body").alias("text")).collect()}
        self.post_compound = {r._Id: r.compound for r in f.post_scores().collect()}
        self.comment_compound = {r._Id: r.compound for r in f.comment_scores().collect()}
        counts = Counter(t for p in self.posts.values() for t in tags_of(p._Tags))
        self.counts = dict(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:20])
        self.questions = {i: p for i, p in self.posts.items() if p._PostTypeId == 1}
        self.answers = {i: p for i, p in self.posts.items() if p._PostTypeId == 2}

    def top_tags(self, question):
        return [t for t in tags_of(self.questions[question]._Tags) if t in self.counts] if question in self.questions else []
