"""Near duplicates, repeated lines and passages, contamination, shards and URL rules against brute force. All texts are made up."""

import random
import re
from collections import Counter

from xxhash import xxh3_64_intdigest

from forumspark.llm import contamination, lines, neardup, passages, sharding, url_filter


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def changed(text, seed, share):
    rng = random.Random(seed)
    return " ".join("zz" + str(rng.random())[2:7] if rng.random() < share else w for w in text.split(" "))


BASE = [prose(i, 120) for i in range(12)]
COPIES = BASE + [BASE[0], BASE[0].upper(), *[changed(BASE[i], 10 * i + k, 0.01 * k) for i in range(12) for k in range(1, 6)]]
ODD = [None, "", "  \n ", "only three words", "Only Three\twords", "one"]


def test_near_duplicates_match_all_pairs(corpus):
    texts = COPIES + ODD
    sets = []
    for t in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if x]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))

    def find(x):
        return x if parent[x] == x else find(parent[x])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    got = {r.doc_id: r for r in neardup.near_duplicates(corpus(texts)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


def test_many_edited_copies_of_one_text_are_one_group(corpus):
    original = prose(500, 400).split(" ")
    texts = [" ".join(original)]
    for i in range(300):
        words, rng = list(original), random.Random(i)
        for at in rng.sample(range(400), 8):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    got = neardup.near_duplicates(corpus(texts)).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_copies_too_far_from_each_other_are_not_compared_in_pairs(spark):
    """Made-up sets: 200 copies of one, each with about a fifth of its values replaced, and a close copy of one of these."""
    rng, new = random.Random(3), iter(range(10_000, 1_000_000))
    sets = {i: [next(new) if rng.random() < 0.2 else v for v in range(600)] for i in range(200)}
    sets[200] = [next(new) if v % 50 == 0 else x for v, x in enumerate(sets[7])]
    rare = neardup._rarest_shingles(spark.createDataFrame(list(sets.items()), "id long, shingles array<long>"), 0.75)
    apart = spark.createDataFrame([(i, i) for i in sets], "node long, component long")
    assert [tuple(r) for r in neardup._remaining_pairs(rare, apart, 0.75).collect()] == [(7, 200)]


def test_near_duplicates_of_no_rows(corpus):
    assert neardup.near_duplicates(corpus(["x"]).where("doc_id < 0")).count() == 0


def test_repeated_passages_match_a_scan(corpus):
    texts = [prose(1, 60), None, "", BASE[0], BASE[0], "x y " * 40, prose(2, 30) + " " + " ".join(BASE[1].split()[:25]) + "\n" + prose(3, 30), BASE[1], *COPIES[12:30]]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = (t or "").split()
        keep = [True] * len(w)
        for s in range(len(w) - 19):
            gram = tuple(w[s:s + 20])
            if gram in seen:
                keep[s:s + 20] = [False] * 20
            seen.add(gram)
        want[i] = (len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k))
    got = passages.remove_repeated_passages(corpus(texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_a_full_map_changes_no_result(corpus):
    docs = corpus(COPIES)
    assert sorted(passages.remove_repeated_passages(docs, map_bits=64).collect()) == sorted(passages.remove_repeated_passages(docs).collect())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def keys(found):
    return {int(key) for _, part in found for key in part}


def test_hashes_do_not_depend_on_the_lines_around():
    texts = [prose(i, 9) for i in range(5)] + ["é😀" * 15]
    every = lines.LineHashes(texts)
    for i, text in enumerate(texts):
        alone = lines.LineHashes([text])
        assert alone.sketches()[0] == every.sketches()[i]
        for keys_of in (lines.index_keys, lines.probe_keys):
            assert keys(keys_of(alone, 2)) == {int(k) for n, part in keys_of(every, 2) for k in part[n == i]}


def test_edit_band_and_keys_agree_with_the_full_table():
    rng = random.Random(5)
    for _ in range(3000):
        a = "".join(rng.choices("ab", k=rng.randint(0, 9)))
        b = "".join(rng.choices("ab", k=rng.randint(0, 9))) if rng.random() < 0.5 else a[:rng.randint(0, 9)] + "b" + a[rng.randint(0, 9):]
        for edits in range(4):
            near = distance(a, b) <= edits
            assert lines.within(a, b, edits) == near
            short, long = sorted((a, b), key=len)
            if near and len(short) > edits:
                a_hash, b_hash = lines.LineHashes([short]), lines.LineHashes([long])
                assert keys(lines.index_keys(a_hash, edits)) & keys(lines.probe_keys(b_hash, edits))
                assert int(a_hash.sketches()[0] ^ b_hash.sketches()[0]).bit_count() <= 4 * edits


def test_frequent_lines_keep_their_first_place(corpus):
    footer = "all rights reserved by the river company"
    texts = [f"{prose(i, 12)}\n{footer[:i] + footer[i + 1:] if i % 2 else footer}\nok" for i in range(9)] + [None, "", "ok\nok\nok\nok\nok\nok\nok\nok"]
    got = {r.doc_id: r for r in lines.remove_repeated_lines(corpus(texts)).collect()}
    assert {i: r.removed for i, r in got.items()} == {i: [1] if 0 < i < 9 else [] for i in range(12)}
    assert got[0].kept_text == texts[0] and got[3].kept_text == texts[3].split("\n")[0] + "\nok"
    assert got[9].kept_text is None and got[11].kept_text == texts[11] and got[11].n_lines == 8


def test_lines_in_few_places_have_classes_and_links(corpus):
    line = "the river runs slowly over the stones"
    got = {r.doc_id: r for r in lines.remove_repeated_lines(corpus([f"{line}\nok", f"{line}s\n\nok", prose(1, 12), None])).collect()}
    assert [(r.removed, [c.number for c in r.classes], r.n_links) for _, r in sorted(got.items())] == [([], [0, 1], 1), ([], [0, 2], 1), ([], [], 0), ([], [], 0)]
    assert [c["class"] for c in got[0].classes] == [c["class"] for c in got[1].classes]


def test_contamination_matches_a_scan(spark, corpus):
    items = [("a", BASE[0][:200]), ("b", "Short item"), ("c", None), ("d", "!!"), ("e", BASE[1]), ("f", "zebra")]
    texts = ["x " + BASE[0][:120] + " y", "a SHORT-item. here " * 3, None, "", BASE[1], prose(77, 50), "zebra é zebra " + prose(78, 100)]

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = {r.doc_id: r for r in contamination.judge_contamination(corpus(texts), spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for name, item in items:
            v = words(item)
            n = min(13, len(v))
            grams = {tuple(v[j:j + n]) for j in range(len(v) - n + 1)} if v else set()
            for s in range(len(w) - n + 1):
                if tuple(w[s:s + n]) in grams:
                    hit |= set(range(s, s + n))
                    found.add(name)
        assert tuple(got[i]) == (i, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))


def test_shards_are_even_and_keep_equal_texts_together(corpus):
    texts = [f"t{i}" for i in range(300)] + [f"t{i}" for i in range(0, 300, 3)] + ["hot"] * 150 + [None, ""]
    got = sharding.deal_shards(corpus(texts), shards=7).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    for s in sizes:
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sizes[s]))
    places = {}
    for r in got:
        places.setdefault(r.link, set()).add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 7


def test_windows_that_share_one_hash_by_chance_stay(spark):
    rows = [(7, 1, 1, 0), (7, 2, 2, 0), (7, 1, 3, 5), (8, 4, 4, 0), (9, 4, 5, 0), (None, 0, 6, 3)]
    windows = spark.createDataFrame(rows, "hash long, check int, doc_id long, start int")
    assert sorted(tuple(r) for r in passages.later_windows(windows).collect()) == [(3, 5), (6, 3)]


def test_distrust_blocks_hosts_that_link_to_blocked_ones_only(spark):
    """Made-up hosts: one links to a blocked host, one to a trusted one, and both lie under the same public suffix."""
    link = '<a href="http://{}/p">x</a>'.format
    pages = [("http://spam.info/p", None), ("http://farm.co.uk/1", link("spam.info")), ("http://shop.co.uk/1", link("good.com")), ("http://good.com/p", None),
             ("http://alone.co.uk/1", None), *[(f"http://site{i}.org/1", None) for i in range(20)]]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages * 2)], "page_id long, url string, html string")
    got = url_filter.judge_pages(pages, url_filter.RULES | {("spam.info", "/p"): "block"}).collect()
    assert len(got) == len({r.host for r in got}) * 2 and {r.host for r in got if r.verdict == "block"} == {"spam.info", "farm.co.uk"}
    assert url_filter.judge_pages(pages.limit(0)).isEmpty()


def test_host_verdicts_match_a_dense_solution(spark):
    import numpy as np
    rng, n = random.Random(11), 40
    links = {(k, rng.randrange(n), rng.randrange(n)): float(rng.randint(1, 4)) for k in ("allow", "block") for _ in range(90)}
    seeds = {"allow": [1, 2, 3, 4], "block": [5, 6]}
    want = {}
    for kind, hosts in seeds.items():
        moves, start = np.zeros((n, n)), np.zeros(n)
        for (k, a, b), w in links.items():
            moves[b, a] += w * (k == kind)
        moves /= np.maximum(moves.sum(axis=0), 1e-300)
        start[hosts] = 1 / len(hosts)
        want[kind] = np.linalg.solve(np.eye(n) - url_filter.FOLLOW * moves, (1 - url_filter.FOLLOW) * start)
    got = url_filter.host_standing(
        spark.createDataFrame([(k, str(h), 1 / len(hosts)) for k, hosts in seeds.items() for h in hosts], "kind string, host string, score double"),
        spark.createDataFrame([(k, str(a), str(b), w) for (k, a, b), w in links.items()], "kind string, src string, dst string, weight double"),
        spark.createDataFrame([(str(i), 1 / n) for i in range(n)], "host string, share double")).collect()
    blocked = {int(r.host) for r in got if r.blocked}
    assert blocked == {i for i in range(n) if want["block"][i] > want["allow"][i] + 1 / n} and 0 < len(blocked) < n


def test_url_rules_and_standing(spark):
    urls = ["http://A.Example.com/en/x?y", "https://www.example.com/en/#a", "http://x.net/es/1", "http://x.net/de/1", "no scheme", None, "ftp://com", "http://bad.org/1"]
    pages = spark.createDataFrame([(i, u, '<a href="http://spam.info/p">s</a>') for i, u in enumerate(urls)] + [(20, "http://spam.info/q", None)], "page_id long, url string, html string")
    rules = url_filter.RULES | {("spam.info", "/p"): "block"}
    got = {r.page_id: r for r in url_filter.judge_pages(pages, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (0, 1, 2, 4, 5, 6)] == [
        ("a.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("x.net", "/es/1", "net/es/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("com", "", None, "allow")]


def test_many_removed_lines_of_one_long_text_take_linear_time(spark):
    import time

    from pyspark.sql import functions as F
    n = 400_000
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(F.lit("line "), i.cast("string"))), "\n")
    long = spark.range(1).select(text.alias("text"), F.sequence(F.lit(0), F.lit(n - 1), F.lit(2)).alias("removed"))
    start = time.time()
    kept = long.select(lines.text_without("text", "removed").alias("kept")).first().kept.split("\n")
    assert kept == [f"line {i}" for i in range(2, n + 1, 2)] and time.time() - start < 30


def test_linked_lines_match_all_pairs(corpus):
    rng = random.Random(5)
    every = [prose(i, 8) for i in range(30)] + ["a" * 25, "a" * 26, "ab" * 13]
    for base in every[:20]:
        line = base
        for _ in range(4):
            at, new = rng.randrange(len(line)), rng.choice("abcxyz ")
            line = rng.choice([line[:at] + line[at + 1:], line[:at] + new + line[at:], line[:at] + new + line[at + 1:]])
            every.append(line)
    every = list(dict.fromkeys(x for x in every if len(x) >= lines.LEAST_CHARS))

    def apart(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]
    want = {frozenset((a, b)) for i, a in enumerate(every) for b in every[:i] if apart(a, b) <= lines.EDITS}
    name = {lines._signed(xxh3_64_intdigest(x)): x for x in every}
    docs = corpus(["\n".join(every[i::7]) for i in range(7)] + [None, "", "short"])
    assert {frozenset((name[r.a], name[r.b])) for r in lines.linked_lines(docs).collect()} == want and len(want) > 40
