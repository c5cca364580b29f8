"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes every space as a marker character and, in a model whose
pieces never run across a marker, segments the text between two marker runs
independently of the rest.  So each distinct marked word is segmented once per
task and its ids are looked up at every position where the word stands.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.sources.tables import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
# Words kept in one task's table, about 120 MB; a full table starts anew, which changes no result.
TABLE_WORDS = 600_000
# Longer words are segmented where they stand and not kept.
LONGEST_KEPT = 64
# Characters of text whose new words are segmented together.
GROUP_CHARS = 1 << 20
# Bytes of text whose ids and decoded texts are held at a time; one longer text stays whole.
SLICE_BYTES = 1 << 18


def model_path(tokenizer_dir: str | None = None) -> str:
    """The model file in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class WordTable:
    """Ids of marked words, filled as texts are encoded.

    Raises ValueError for a model with pieces across a marker or without the
    leading marker, for which words could not be segmented apart.
    """

    def __init__(self, model: bytes, table_words: int = TABLE_WORDS):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor()
        self.model.load_from_serialized_proto(model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces) or not self.model.normalize("a").startswith(MARK):
            raise ValueError("the model's pieces are not confined to marked words")
        self.alone = np.array([self.model.piece_to_id(MARK)], np.int32).tobytes()
        self.table_words = table_words
        self.ids: dict[str, bytes] = {}

    def _segment(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words given without their first marker, which encoding puts back."""
        found = self.model.encode(words, num_threads=1)
        return {w: array("i", x).tobytes() if w else self.alone for w, x in zip(words, found)}

    def _words(self, text: str) -> list[str]:
        """Marked words of the normalised text, without their first marker."""
        marked = self.model.normalize(text)
        if MARK + MARK in marked:
            return [w[1:] for w in MARKED_WORD.findall(marked)]
        return marked.split(MARK)[1:]

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        words = [self._words(t) for t in texts]
        every = set().union(*words)
        new = every.difference(self.ids)
        if len(self.ids) + len(new) > self.table_words:
            self.ids, new = {}, every
        found = self._segment(list(new)) if new else {}
        long = {w: x for w, x in found.items() if len(w) > LONGEST_KEPT}
        self.ids.update(found if not long else {w: x for w, x in found.items() if w not in long})
        look = self.ids.__getitem__ if not long else (self.ids | long).__getitem__
        for x in words:
            yield np.frombuffer(b"".join(map(look, x)), np.int32)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids that the library gives for each text, without begin or end ids; null counts as empty.

        New words of neighbouring texts are segmented in one call.
        """
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return next(self.encode_all([text]))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500, text_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches by the size of their second column's texts, so that the results of one cut stay small in memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            fits = int(np.searchsorted(ends, ends[start] - sizes[start] + text_bytes, "right"))
            end = min(max(fits, start + 1), start + rows)
            yield batch.slice(start, end - start)
            start = end


def encode_documents(docs: DataFrame, model_file: str | None = None, end_id: bool = True) -> DataFrame:
    """Token ids and decoded text of every document: (doc_id, token_ids, decoded).

    The ids equal the library's own for the whole text; ``end_id`` appends the
    model's end id.  ``decoded`` is what the library decodes from these ids.
    A null text counts as empty: only the end id, and an empty decoded text.
    Every input row gives one row, repeated and null doc_ids included; further
    columns are not read.
    """
    with open(model_file or model_path(), "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        end = np.array([table.model.eos_id()] if end_id else [], np.int32)
        for batch in slices(batches):
            ids = [np.concatenate([x, end]) for x in table.encode_all(batch.column(1).to_pylist())]
            decoded = [table.model.decode(x.tolist()) for x in ids]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(decoded, pa.string())],
                ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the ids, as decimal text, and of the decoded text."""
    return encoded.withColumns({
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256),
        "decoded_sha256": F.sha2("decoded", 256)})


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"))
    return with_digests(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
