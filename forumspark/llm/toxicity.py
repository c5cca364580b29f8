"""Toxicity scores from a logistic regression fitted by follow-the-regularised-leader steps.

A text is the set of its hashed words, word pairs and word pairs with one word
between.  Each weight has its own learning rate, which falls with the gradients
it has seen, and an L1 penalty keeps weights at zero until the evidence
exceeds it; what remains is a small table that every scoring task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.sources.tables import read_table, stored

# Hashed features have 2 ** BITS weights; the bias follows as the last one.
BITS = 18
# Labelled texts that the model is fitted on at most, and passes over them.
SAMPLE = 20_000
PASSES = 4
RATE, SMOOTH, L1, L2 = 1.0, 1.0, 8.0, 1.0
# One labelled row in so many is kept out of the fitting.
FOLDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def features(text: bytes | None) -> np.ndarray:
    """Numbers of the weights that a text uses, each once, in ascending order.

    A-Z is lower-cased; words are runs of ASCII letters, digits and all characters
    beyond ASCII.  A text without words uses none.
    """
    from xxhash import xxh3_64_intdigest
    words = (text or b"").lower().translate(_TO_SPACE).split()
    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    with np.errstate(over="ignore"):
        pairs = [(each[:-gap] * _STEP + each[gap:] + np.uint64(gap)) * _STEP for gap in (1, 2) if len(each) > gap]
    return np.unique(np.concatenate([each, *pairs]) >> np.uint64(64 - BITS)).astype(np.int32)


def weights_of(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that the gradient sums ``z`` and squared sums ``n`` stand for; the bias, last, has no penalty."""
    rates = (SMOOTH + np.sqrt(n)) / RATE
    weights = np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / (rates + L2))
    weights[-1] = -z[-1] / rates[-1]
    return weights


def chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def learn(z: np.ndarray, n: np.ndarray, used: np.ndarray, label: float) -> None:
    """One step on one text: update the sums of the weights it uses and of the bias."""
    at = np.append(used, len(z) - 1)
    weights = weights_of(z[at], n[at])
    slope = chance(weights.sum()) - label
    grown = n[at] + slope * slope
    z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * weights
    n[at] = grown


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One text at a time: a batch may hold many long ones.
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            used = features(text.cast(pa.binary()).as_py())
            yield pa.RecordBatch.from_arrays([pa.array([label], pa.float64()), pa.array([used], pa.list_(pa.int32()))], ["label", "used"])


def _pass_over(z: np.ndarray, n: np.ndarray):
    """One pass over all labelled texts of a task, from the given sums; gives the new ones where they aren't 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new_z, new_n = z.copy(), n.copy()
        for batch in batches:
            for label, used in zip(batch.column(0).to_pylist(), batch.column(1)):
                learn(new_z, new_n, used.values.to_numpy(), label)
        at = np.flatnonzero(new_n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(new_z[at]), pa.array(new_n[at])], ["at", "z", "n"])
    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, passes: int = PASSES) -> np.ndarray | None:
    """The weights, fitted on at most ``sample`` labelled texts; None without any.

    ``labels`` has (doc_id, toxic).  The sample is the same on every run: the rows
    with the lowest hashes of their doc_id.  A doc_id that is labelled twice
    counts as toxic if one label says so; a null doc_id or label isn't used.
    The steps follow each other, so they run in one task, over this bounded sample.
    """
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text")
    rows = stored(texts.mapInArrow(_featurise, "label double, used array<int>")
                  .repartition(1).sortWithinPartitions(F.xxhash64("used"), "label"), "toxicity-sample").coalesce(1)
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for _ in range(passes):
        for at, *sums in rows.mapInArrow(_pass_over(z, n), "at long, z double, n double").collect():  # one row per weight
            z[at], n[at] = sums
    return weights_of(z, n) if n[-1] else None


def score_toxicity(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """(doc_id, score) of every row of ``docs``: the chance, from 0 to 1, that the text is toxic.

    A null text counts as empty and takes the chance of a text that says nothing;
    without weights every score is 0.  Null and repeated doc_ids keep their
    rows; further columns are not read.
    """
    known = weights is not None
    at = np.flatnonzero(weights) if known else np.empty(0, np.int64)
    values = weights[at] if known else np.empty(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << BITS) + 1)
        table[at] = values
        for batch in batches:
            scores = [chance(table[features(text.cast(pa.binary()).as_py())].sum() + table[-1]) if known else 0.0 for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one labelled document in five, by the CRC of its id, is held out of the fitting."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
