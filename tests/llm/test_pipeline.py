"""The corpus pipeline from end to end on a small folder of tables."""

import os

import corpus_pipeline


def test_stages_pass_on_document_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    done = corpus_pipeline.run(spark, sf001)
    assert 0 < done.count() < before
    assert done.where("n_tokens < 2 or n_tokens != size(token_ids)").count() == 0
    first = corpus_pipeline.STAGES[0][1](spark, docs, sf001)
    assert first.columns == columns


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, sf001):
    """Clean documents stay beside rejected ones of the same doc_id (texts made up for the test)."""
    clean = ["the river of stone and the house that is in a green tree number " + " ".join(f"{w}{i}" for i in range(60)) for w in ("one", "two")]
    footer = "all rights reserved by the river company"
    rows = [(None, clean[0]), (None, "short"), (7, clean[1]), (7, "short")]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], "doc_id long, text string, lang string, n_chars long")
    kept = corpus_pipeline.quality_rules(spark, docs, sf001)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, clean[0]), (7, clean[1])}

    texts = [f"{footer}\nbody {i}" for i in range(8)] + ["body 8\nbody 9"]
    docs = spark.createDataFrame([(7, t, "en", len(t)) for t in texts], "doc_id long, text string, lang string, n_chars long")
    left = sorted(r.text for r in corpus_pipeline.line_dedup(spark, docs, sf001).collect())
    assert "body 8\nbody 9" in left and len(left) == 9 and sum(footer in t for t in left) == 1
