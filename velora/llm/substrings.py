"""Remove long passages that a document with a smaller id holds too.

Texts are cut into all their windows of so many words, and windows are grouped by hash. Only windows around a phrase
that two documents share are hashed and dealt out. A word goes if any repeated window holds it, so
both ends of a removed passage are exact to the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.stored import small_side
from velora.llm.words import Hasher, Words, slices
from velora.session import stored


def window_phrases(t: Words, hasher: Hasher, hashes: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """For each window of words, by its first word, the smallest hash of a phrase in it.

    Equal windows get equal phrases, and neighbouring windows mostly share theirs, so that few are needed.
    """
    least, width, wanted = hasher.window_hashes(hashes, phrase), 1, window - phrase + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def _texts(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), *more)


def phrases(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """doc_id and phrase: the hashes that stand for all windows of each text, each once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            t = Words(batch.column("text"))
            inside = np.flatnonzero(t.within(window))
            least, doc = window_phrases(t, hasher, hasher.word_hashes(t), window, phrase)[inside], t.doc[inside]
            new = np.ones(len(least), dtype=bool)
            new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc[new])), pa.array(least[new].view(np.int64))], names=["doc_id", "phrase"]
            )

    return _texts(docs).mapInArrow(run, "doc_id long, phrase long")


def shared_windows(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """doc_id, hash and place (first word) of every window whose phrase is among the text's ``shared`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            t, shared = Words(batch.column("text")), batch.column("shared")
            inside = np.flatnonzero(t.within(window))
            hashes, doc = hasher.word_hashes(t), t.doc[inside]
            least = window_phrases(t, hasher, hashes, window, phrase)[inside]
            known = shared.flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(len(shared)), shared.value_lengths().to_numpy(zero_copy_only=False))
            factor = np.uint64(0x9E3779B97F4A7C15)
            found = np.isin(least + doc.astype(np.uint64) * factor, known + owner.astype(np.uint64) * factor)
            at, doc = inside[found], doc[found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(hasher.window_hashes(hashes, window)[at].view(np.int64)),
                 pa.array((at - t.first[doc]).astype(np.int32))], names=["doc_id", "hash", "place"],
            )

    return _texts(docs, "shared").mapInArrow(run, "doc_id long, hash long, place int")


def repeated_windows(docs: DataFrame, copies: DataFrame, window: int, phrase: int) -> DataFrame:
    """doc_id and places: the first words of the windows that a document with a smaller id holds too. Without ``copies``."""
    marked = stored(phrases(docs, window, phrase).join(copies, "doc_id", "left_anti"), "phrases")
    twice = marked.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    shared = marked.join(twice, "phrase", "left_semi").groupBy("doc_id").agg(F.collect_set("phrase").alias("shared"))
    shared = small_side(stored(shared, "shared-phrases"), "shared", 4_000_000)
    windows = stored(shared_windows(docs.join(shared, "doc_id"), window, phrase), "windows")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = windows.join(first.select("hash", "first"), "hash").where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def remove_repeated_passages(docs: DataFrame, window: int = 50, phrase: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and text: the words left, joined by one space.

    A word goes if it lies in a window of so many words that a document with a smaller doc_id holds too;
    windows are judged on the input. Copies of a whole text are found first, by checksums, and lose all
    words if they fill a window. doc_id names a document: rows that repeat one must be copies. Null texts count as
    empty; an empty table gives an empty result. Windows are compared by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    key = [F.xxhash64("text").alias("hash"), F.crc32(F.col("text").cast("binary")).alias("crc"), F.length("text").alias("n")]
    keys = docs.where("text is not null").select("doc_id", *key)
    first = keys.groupBy("hash", "crc", "n").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = keys.join(first, ["hash", "crc", "n"]).where("doc_id > first").select("doc_id").distinct()
    copies = small_side(stored(copies, "copies"))
    found = repeated_windows(docs, copies, window, phrase)
    found = found.select("doc_id", "places", F.lit(False).alias("copy"))
    found = found.union(copies.select("doc_id", F.array().cast("array<int>"), F.lit(True)))
    found = stored(found, "passages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places, copy in zip(batch.column("text"), batch.column("places"), batch.column("copy").to_pylist()):
                words = (text.as_py() or b"").split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if copy and len(words) >= window:
                    gone[0] = 1
                elif places.is_valid:
                    at = places.values.to_numpy()
                    gone += np.bincount(at, minlength=len(gone)) - np.bincount(at + window, minlength=len(gone))
                kept = np.cumsum(gone)[:-1] == 0
                left = words if kept.all() else [w for w, k in zip(words, kept.tolist()) if k]
                rows.append((len(words), len(words) - len(left), b" ".join(left)))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary())))],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    cut = _texts(docs.join(found, "doc_id", "left"), "places", "copy").mapInArrow(run, "doc_id long, n_words long, n_removed long, text binary")
    return cut.withColumn("text", F.col("text").cast("string"))
