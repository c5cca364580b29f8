"""Vector codes against a full search, conversation repair against a shortest-path search, toxicity on held-out texts. All rows are made up."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from forumspark.llm import conversations, toxicity, vector_codes


# ------------------------------------------------------------------ vectors

def full_search(rows, entries, rounds):
    """Codes by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in kept], np.float64) * 1024).astype(int)
    codes, error = [], 0
    for part in np.split(whole, 4, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            far = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = far.argmin(axis=1)
            if turn < rounds:
                for e in set(nearest):
                    book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        error = error + far.min(axis=1)
    return {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(error[i])) for i, r in enumerate(kept)}


def test_vector_codes_match_a_full_search(spark):
    rng = np.random.default_rng(3)
    # A coarse grid gives many entries at equal distances.
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 12) / 1024], i % 3) for i in range(400)]
    rows += [(900, rows[5][1], None), (901, None, 1), (902, [None] * 12, 1), (903, [float("nan")] * 12, 1), (904, [float("inf")] * 12, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    coded, books = vector_codes.compress_vectors(table, entries=40, rounds=2)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == full_search(rows, 40, 2)
    assert [b.shape for b in books] == [(40, 3)] * 4


def test_tree_search_keeps_the_lowest_of_equal_entries():
    rng = np.random.default_rng(4)
    for spread in (1, 3, 1000):
        entries, queries = rng.integers(-spread, spread + 1, (200, 5)), rng.integers(-spread, spread + 1, (500, 5))
        far = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
        found, square = vector_codes.nearest_entries(vector_codes.build_tree(entries), entries, queries)
        assert (found == far.argmin(axis=1)).all() and (square == far.min(axis=1)).all()


def test_vectors_that_cannot_be_coded_keep_their_row(spark):
    rows = [(1, [0.5, 1.0, 0.0, 0.0, 1.0], 1), (2, [0.5, 1.0], 1), (3, [], 1), (4, [1e30, 0.0, 0.0, 0.0, 0.0], 1), (None, [0.5, 1.0, 0.0, 0.0, 1.5], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress_vectors(table)
    assert {r.vec_id: r.code for r in coded.collect()} == {1: "00000000", 2: None, 3: None, 4: None, None: "00000001"}
    assert [b.shape[1] for b in books] == [2, 1, 1, 1]
    coded, books = vector_codes.compress_vectors(table.where("vec_id < 0"))
    assert coded.collect() == [] and books == []


# -------------------------------------------------------------- conversations

def cheapest(rows):
    """Cost, edits and turns by a shortest-path search over (rows read, last role)."""
    moves = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    names = {"u": "user", "a": "assistant"}
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, turns = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return faults, cost, edits, "\n".join(turns)
        if (i, last) in done:
            continue
        done.add((i, last))
        options = [("I", r, names[r], "", 3, i) for r in "ua"]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 4, edits + "D", i + 1, last, turns))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                options += [("K", role[:1], role, text, more, i + 1)] + [("R", r, names[r], text, 3 + more, i + 1) for r in "ua"]
        for edit, initial, role, text, price, at in options:
            if (last, initial) in moves:
                heapq.heappush(queue, (cost + price, edits + edit, at, moves[last, initial], turns + (f"{role}:{text}",)))


def talk(seed, n):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Well.", "so and so."]
    return [(t, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(texts) if rng.random() < 0.5 else f"Line {seed} {t}.") for t in range(n)]


def test_repairs_match_a_shortest_path_search(spark):
    # The last two are longer than one run of rows.
    talks = {i: talk(i, i % 12) for i in range(60)} | {100: talk(100, 150), 101: talk(101, 400)}
    rows = [(c, t, r, x, "x") for c, turns in talks.items() for t, r, x in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(7)
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {r.conv_id: r for r in conversations.judge_conversations(table, every).collect()}
    assert set(got) == set(talks)
    for c, turns in talks.items():
        faults, cost, edits, text = cheapest(turns)
        initials = [r[:1] for _, r, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        r = got[c]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (r.gaps, r.illegal, r.cost, r.audit, r.repaired_sha256) == (0, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()), c


def test_repaired_turns_and_null_values(spark):
    rows = [(None, 5, "user", "How?"), (None, None, "system", "Be kind."), (None, 7, None, "Like this."), (1, None, "user", None), (1, None, "user", None)]
    judged, repaired = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in judged.collect()}
    assert (got[None].gaps, got[None].audit, got[None].cost) == (1, "KKR", 3)
    assert (got[1].gaps, got[1].blank, got[1].audit) == (0, 2, "DD")
    turns = [(t.role, t.text) for r in repaired.where("conv_id is null").collect() for t in r.turns]
    assert turns == [("system", "Be kind."), ("user", "How?"), ("assistant", "Like this.")]


# ------------------------------------------------------------------ toxicity

@pytest.fixture(scope="module")
def remarks(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=40)
        if i % 5 == 0:
            text[rng.randrange(40)] = rng.choice(["Blorg,", "blorg", "(zonk)"])  # stand-ins for insults
        rows.append((i, " ".join(text), int(i % 5 == 0), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_toxicity_of_held_out_texts(spark, remarks):
    weights = toxicity.fit_toxicity(remarks, remarks.where("doc_id % 3 != 0").select("doc_id", "toxic"))
    assert 0 < np.count_nonzero(weights) < 1000
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(remarks, weights).collect()}
    held_out = [i for i in scores if i % 3 == 0]
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in held_out)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, " ?! "), (2, "blorg " * 50_000)], "doc_id long, text string")
    low = [r.score for r in toxicity.score_toxicity(odd, weights).collect()]
    assert low[0] == low[1] == low[2] < 0.5 < low[3]


def test_toxicity_without_labels(remarks):
    weights = toxicity.fit_toxicity(remarks, remarks.where("doc_id < 0").select("doc_id", "toxic"))
    assert weights is None
    assert {r.score for r in toxicity.score_toxicity(remarks, weights).collect()} == {0.0}
    assert toxicity.score_toxicity(remarks.where("doc_id < 0"), weights).collect() == []
