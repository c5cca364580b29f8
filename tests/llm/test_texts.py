"""Encoding, packing, quality rules and personal data against direct computations. All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from forumspark.llm import packing, personal_data, pieces, quality

WORDS = "the of and to in house tree river stone a is that small green runs slowly over bridge".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [None, "", " ", "a  b ", "x▁y \t\n z", "日本 語😀", prose(1, 900), "w" * 9000, prose(1, 900)]


@pytest.fixture(scope="module")
def library():
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def test_encoding_equals_the_library(corpus, library):
    got = {r.doc_id: r for r in pieces.encode_documents(corpus(ODD)).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_eos=True)
        assert list(got[i].token_ids) == ids
        assert got[i].decoded == library.decode(ids)


def test_a_full_word_table_starts_anew(library):
    table = pieces.WordTable(library.serialized_model_proto(), table_words=3)
    for text in ODD[3:]:
        assert table.encode(text).tolist() == library.encode(text)


def test_packing_is_lossless_and_tight(corpus, library):
    rows = packing.pack_documents(corpus(ODD).repartition(1), row_tokens=64).collect()
    parts = {}
    for r in rows:
        ids = np.frombuffer(r.token_bytes, "<u2")
        assert len(ids) == 64 and r.segment_ends[-1] == r.n_tokens and r.position_resets == r.segment_ends[:-1]
        for doc, at, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:]):
            parts.setdefault(doc, {})[at] = ids[a:b].tolist()
    for i, text in enumerate(ODD):
        assert sum((v for _, v in sorted(parts[i].items())), []) == library.encode(text or "", add_eos=True)
    assert len(rows) == -(-sum(r.n_tokens for r in rows) // 64)


def test_packed_rows_are_written(spark, sf001):
    rows = packing.packed_rows(spark, sf001)
    assert rows.inputFiles() and all("packed-tokens" in path for path in rows.inputFiles())
    assert rows.where(f"length(token_bytes) != {2 * packing.ROW_TOKENS}").isEmpty() and not rows.isEmpty()


def test_best_fit_takes_the_fullest_row_that_fits():
    rng = random.Random(2)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    free, want = [], []
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        fits = [s for s in free if s >= lengths[i]]
        if fits:
            free.remove(min(fits))
            free.append(min(fits) - lengths[i])
        else:
            free.append(50 - lengths[i])
        want.append(i)
    rows = packing.best_fit(lengths, 50)
    assert sorted(i for r in rows for i in r) == sorted(want)
    assert sorted(50 - sum(lengths[i] for i in r) for r in rows) == sorted(free)


def test_quality_counts_and_verdict(spark):
    texts = [None, "", prose(3, 400), prose(4, 10), "same line here\n" * 3 + "a | b # c\n\n\n", " ".join(["one two three four five six seven eight nine"] * 9),
             " ".join(w + "%%%$$$" for w in prose(5, 300).split())]
    docs = spark.createDataFrame([(i, t, "en" if i else None) for i, t in enumerate(texts)] + [(50 + i, prose(50 + i, 300), "en") for i in range(30)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        grams = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        twice = {k for j, g in enumerate(grams) if grams.count(g) > 1 for k in range(j, j + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(twice) > 30 * len(words)
        assert tuple(got[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice), failed)
    assert got[2].kept and not got[6].kept
    assert all(got[50 + i].kept for i in range(30))


FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": all(int(x) < 256 for x in value.split(".")) if kind == "ip" else None,
            "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_match_the_plain_patterns(corpus):
    texts = [None, "", "a@b.com_x@y.org a@b..c 1.2.3.4.5.6.7.8 999.1.1.1", "😀 +1 (222) 333-4444 5 4111 1111-1111 1111 é+12345678 9)",
             "1" * 30000, "@" * 50 + "a" * 30000, "1 " * 20000, "+1" + "(" * 3000, "write to x.y@mail.example or 10.0.0.1"]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(corpus(texts)).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(FORMATS.items(), 1)
                      for m in re.finditer(p, text or "") if passes(kind, m[0]))
        assert [(s.start, s.rank, s.end, s.kind) for s in got[i] if s.base] == want


def test_disguised_personal_data_is_found_and_lookalikes_are_not(spark):
    """Recall per kind on disguised values, beside dates, order numbers and lists; all numbers and names are made up."""
    rng = random.Random(7)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))

    def card():
        number = "4" + digits(14)
        return next(number + d for d in "0123456789" if passes("card", number + d))

    def disguised(kind):
        if kind == "email":
            name, host = rng.choice(["jane.doe", "info", "k_lee99"]), rng.choice(["mail3.example", "post", "web-shop"])
            return rng.choice([f"{name} [at] {host} [dot] com", f"{name} (at) {host} (dot) org", f"{name} at {host} dot net"])
        if kind == "ip":
            return rng.choice([" . ", "[.]"]).join(str(rng.randrange(256)) for _ in range(4))
        if kind == "card":
            number = card()
            return rng.choice("._/").join(number[i:i + 4] for i in range(0, 16, 4))
        return rng.choice([f"{digits(3)}-{digits(3)}-{digits(4)}", f"00 44 20 {digits(4)} {digits(4)}", f"020 {digits(4)} {digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}"])

    known = [f"{prose(i, 6)} {v} {prose(-i, 5)}" for i in range(60)
             for v in (f"a{i}@mail.example", f"10.{i}.7.{i + 90}", card(), f"+1 ({digits(3)}) {digits(3)}-{digits(4)}")]
    hidden = [(kind, disguised(kind)) for kind in personal_data.KINDS for _ in range(50)]
    other = ["2024-03-11 14:30", "11.03.2024 09:15", "order 12345-67890", "isbn 978-3-16-148410-0", "pages 1, 2, 3, 4", "we met at example.com"]
    texts = known + [f"{prose(i, 5)} {value} {prose(i, 4)}" for i, (_, value) in enumerate(hidden)] + [f"{prose(i, 5)} {v} {prose(i, 4)}" for i, v in enumerate(other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    for kind in personal_data.KINDS:
        found = [(kind, value) in got[len(known) + i] for i, (k, value) in enumerate(hidden) if k == kind]
        assert sum(found) >= 0.9 * len(found), (kind, [v for f, (k, v) in zip(found, [h for h in hidden if h[0] == kind]) if not f])
    assert [got[len(known) + len(hidden) + i] for i in range(len(other))] == [[]] * len(other)


def test_no_documents_and_no_numbers_give_no_personal_data(corpus):
    assert personal_data.find_personal_data(corpus(["x"]).limit(0)).isEmpty()
    assert [r.spans for r in personal_data.find_personal_data(corpus(["only words", None])).collect()] == [[], []]


def test_texts_are_encoded_in_small_cuts():
    import pyarrow as pa
    texts = ["x" * 1000] * 30 + [None, "", "y" * 5000, None] + ["z"] * 20
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    cuts = [c.column(1).to_pylist() for c in pieces.slices(iter([batch, batch.slice(0, 0)]), rows=12, text_bytes=4000)]
    assert sum(cuts, []) == texts
    assert all(len(c) <= 12 and (len(c) == 1 or sum(len(t or "") for t in c) <= 4000) for c in cuts)
