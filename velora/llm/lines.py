"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join. Lines are sets of words. Two sets with a Jaccard similarity of ``least`` or
more share a word among the few rarest of each, so only lines that meet at such a word are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.runs import run_starts, whole_runs
from velora.llm.stored import small_side
from velora.llm.words import Hasher, Words, mix, slices
from velora.session import stored

#: Hashed words are counted in so many cells, whatever the size of the corpus.
CELLS = 1 << 20
#: Cells go from the executors to the driver in so many rows.
CHUNKS = 64
#: Lines that share a word are compared in parts if they are more, each pair of parts in a task of its own.
LARGE = 20_000
#: Pairs are passed on when about so many are found.
PAIRS = 1 << 22


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each cell occur in all texts, at most 2**23 - 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, cells = Hasher(), np.zeros(CELLS, dtype=np.int64)
        for batch in slices(batches, "text"):
            hashes = hasher.word_hashes(Words(batch.column("text")))
            cells += np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=CELLS)
        rows = np.minimum(cells, 2**31 - 1).astype("<i4").reshape(CHUNKS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array([r.tobytes() for r in rows])],
                                         names=["chunk", "counts"])

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        summed = sum(np.frombuffer(c, dtype="<i4").astype(np.int64) for c in rows["counts"])
        return pd.DataFrame({"chunk": rows["chunk"][:1], "counts": [np.minimum(summed, 2**23 - 1).astype("<i4").tobytes()]})

    shape = "chunk int, counts binary"
    chunks = _texts(docs).mapInArrow(count, shape).groupBy("chunk").applyInPandas(total, shape).toPandas()
    found = b"".join(chunks.sort_values("chunk")["counts"])
    return np.frombuffer(found, dtype="<i4") if found else np.zeros(CELLS, dtype="<i4")


def line_sets(t: Words, hasher: Hasher, counts: np.ndarray, least: float) -> dict[str, np.ndarray]:
    """Each line with a word: text, line number, and its set of words as size, hash, parity bits and rarest words.

    A word's number starts with its count, so ascending numbers go from rare to common words. Each
    word flips one of 128 bits; sets that differ in few words differ in no more of these bits.
    """
    hashes = hasher.word_hashes(t)
    new = np.diff(t.line(), prepend=-1) > 0
    first, line = np.flatnonzero(new), np.cumsum(new) - 1
    number = counts[(hashes >> np.uint64(44)).astype(np.int64)].astype(np.int64) << 40 | (hashes & np.uint64(2**40 - 1)).astype(np.int64)
    order = np.argsort(number)
    order = order[np.argsort(line[order].astype(np.uint16 if len(first) < 2**16 else np.int64), kind="stable")]
    number, line = number[order], line[order]
    own = np.ones(len(number), dtype=bool)
    own[1:] = (number[1:] != number[:-1]) | (line[1:] != line[:-1])
    number, line = number[own], line[own]
    size = np.bincount(line, minlength=len(first))
    start = np.cumsum(size) - size
    mixed = mix(number.view(np.uint64))
    breaks, doc = np.flatnonzero(t.data == 10), t.doc[first]
    rarest = np.where(size >= least / (1 - least) - 1e-9, size - np.ceil(least * size - 1e-9).astype(np.int64) + 1, 0)
    place = np.arange(len(number)) - start[line]
    flipped, upper = np.uint64(1) << (mixed >> np.uint64(58)), (mixed & np.uint64(1)).astype(bool)
    return {
        "doc": doc, "line": np.searchsorted(breaks, t.starts[first]) - np.searchsorted(breaks, t.text_starts[doc]),
        "size": size, "words": mix(np.add.reduceat(mixed, start) + size.astype(np.uint64)),
        "parity": np.bitwise_xor.reduceat(np.where(upper, np.uint64(0), flipped), start),
        "parity2": np.bitwise_xor.reduceat(np.where(upper, flipped, np.uint64(0)), start),
        "rarest": number[place < rarest[line]], "n_rarest": rarest,
    }


def line_table(docs: DataFrame, least: float) -> DataFrame:
    """The line sets of all texts; ``again`` marks those that their own text holds before."""
    counts = docs.sparkSession.sparkContext.broadcast(word_counts(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            t = Words(batch.column("text"))
            if not len(t.starts):
                continue
            s = line_sets(t, hasher, counts.value, least)
            again = np.ones(len(s["doc"]), dtype=bool)
            again[np.unique(mix(s["words"] + s["doc"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]] = False
            rarest = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(s["n_rarest"])]).astype(np.int32), s["rarest"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(s["doc"])), pa.array(s["line"], pa.int32()), pa.array(s["size"], pa.int32()),
                 pa.array(s["words"].view(np.int64)), pa.array(s["parity"].view(np.int64)),
                 pa.array(s["parity2"].view(np.int64)), rarest, pa.array(again)],
                names=["doc_id", "line", "size", "words", "parity", "parity2", "rarest", "again"],
            )

    shape = "doc_id long, line int, size int, words long, parity long, parity2 long, rarest array<long>, again boolean"
    return _texts(docs).mapInArrow(run, shape)


def similar(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of rows can reach the similarity, by their sizes, the words after the shared one and parity."""
    both = rows["size"][a] + rows["size"][b]
    shared = np.ceil(least / (1 + least) * both - 1e-9)
    differ = sum(np.bitwise_count((rows[c][a] ^ rows[c][b]).view(np.uint64)) for c in ("parity", "parity2"))
    return (np.minimum(rows["left"][a], rows["left"][b]) >= shared) & (differ <= both - 2 * shared)


def earlier_lines(rows: dict[str, np.ndarray], least: float, most: int | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (row, earlier row) with the same word that may be similar, and whether the row has more of them.

    A row that asks gives its ``most`` nearest earlier ones, or all if None.
    """
    start, at = run_starts(rows["word"]), np.arange(len(rows["word"]))
    pairs, given, more, step, held = [], np.zeros(len(at), dtype=np.int32), np.zeros(len(at), dtype=bool), 1, 0
    active = at[(start < at) & rows["asks"]]
    while len(active):
        active = active[active - step >= start[active]]
        found = active[similar(rows, active, active - step, least)]
        if most is not None:
            full = given[found] >= most
            more[found[full]] = True
            found = found[~full]
            given[found] += 1
            if full.any():
                active = active[~more[active]]
        if len(found):
            pairs.append((found, found - step))
            held += len(found)
        if pairs and (not len(active) or (most is None and held >= PAIRS)):
            a, b = (np.concatenate(x) for x in zip(*pairs))
            yield a, b, more[a]
            pairs, held = [], 0
        step += 1


def split_large(met: DataFrame) -> DataFrame:
    """Deals the lines of words with over LARGE of them to several groups, so that any two lines still meet in one.

    A word's number starts with a count that is never less than the number of its lines, so only frequent ones are counted.
    """
    frequent = met.where(F.shiftright("word", 40) > LARGE).groupBy("word").count().where(F.col("count") > LARGE)
    parts = stored(frequent.select("word", F.ceil(F.col("count") / LARGE).alias("parts")), "large-words")
    if not parts.limit(1).count():
        return met
    met = met.join(small_side(parts), "word", "left")
    own = F.pmod(F.xxhash64("doc_id", "line"), F.col("parts"))
    groups = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.xxhash64("word", F.least(own, other), F.greatest(own, other))
    )
    columns = [c for c in met.columns if c not in ("word", "parts")]
    return met.select(F.explode(F.when(F.col("parts").isNull(), F.array("word")).otherwise(groups)).alias("word"), *columns)


def candidates(sets: DataFrame, least: float, most: int | None, words: DataFrame | None = None) -> DataFrame:
    """Pairs of a line that asks and an earlier one (to_doc, to_line) that share one of their rarest words and may be
    similar. If ``words`` are given, only those bring lines together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "word"):
            new = np.ones(len(rows["word"]), dtype=bool)  # a repeated row would make a line meet itself
            new[1:] = np.any([rows[c][1:] != rows[c][:-1] for c in ("word", "doc_id", "line")], axis=0)
            rows = {c: v[new] for c, v in rows.items()}
            for a, b, more in earlier_lines(rows, least, most):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows["doc_id"][a], rows["line"][a], rows["doc_id"][b], rows["line"][b], more)],
                    names=["doc_id", "line", "to_doc", "to_line", "more"],
                )

    met = sets.select("doc_id", "line", "size", "parity", "parity2", "asks", F.posexplode("rarest").alias("place", "word"))
    if words is not None:
        met = met.join(words, "word", "left_semi")
    left = (F.col("size") - F.col("place")).alias("left")
    met = met.select("word", "doc_id", "line", "size", "parity", "parity2", "asks", left)
    met = split_large(met).repartition("word").sortWithinPartitions("word", "doc_id", "line")
    return met.mapInArrow(run, "doc_id long, line int, to_doc long, to_line int, more boolean")


def verified(docs: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """doc_id and line of the pairs whose sets of words have a Jaccard similarity of ``least`` or more."""
    ends = pairs.select("doc_id", "line").union(pairs.select("to_doc", "to_line")).distinct()
    needed = small_side(stored(ends, "needed-lines"))
    lines = docs.join(needed.select("doc_id").distinct(), "doc_id", "left_semi").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n", -1)).alias("line", "text")
    )
    lines = stored(lines.join(needed, ["doc_id", "line"], "left_semi"), "needed-texts")
    if lines.count() > needed.count():  # repeated rows would multiply the pairs
        lines = stored(lines.dropDuplicates(["doc_id", "line"]), "needed-texts")
    met = pairs.select("doc_id", "line", "to_doc", "to_line").join(lines, ["doc_id", "line"])
    met = met.join(lines.toDF("to_doc", "to_line", "to_text"), ["to_doc", "to_line"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = ((set(a.encode().split()), set(b.encode().split())) for a, b in zip(*(batch.column(c).to_pylist() for c in ("text", "to_text"))))
            near = [len(a & b) >= least * len(a | b) - 1e-9 for a, b in sets]
            yield batch.select(["doc_id", "line"]).filter(pa.array(near, pa.bool_()))

    return met.select("doc_id", "line", "text", "to_text").mapInArrow(alike, "doc_id long, line int").distinct()


def repeated_lines(docs: DataFrame, least: float = 0.8, most: int = 4) -> DataFrame:
    """doc_id and line (from 0) of every line that an earlier one resembles; earlier by doc_id, then line.

    Lines are judged on the input, so a removed line still counts as an earlier one. Lines without a word are
    never repeated. Of lines with equal sets only the first is compared further. Each line first meets
    its ``most`` nearest candidates per shared word; those that had more and match none of them
    then meet all the others.
    """
    sets = stored(line_table(docs, least), "line-sets")
    alone = sets.where(~F.col("again"))
    copies = alone.groupBy("words").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    alone = alone.join(small_side(stored(copies, "equal-lines")), "words", "left")
    own = alone.where("first is null or doc_id = first")
    pairs = stored(candidates(own.withColumn("asks", F.lit(True)), least, most).distinct(), "line-pairs")
    near = stored(verified(docs, pairs, least), "near-lines")
    open_lines = stored(pairs.where("more").select("doc_id", "line").distinct().join(near, ["doc_id", "line"], "left_anti"), "open-lines")
    repeated = sets.where("again").select("doc_id", "line").union(alone.where("doc_id > first").select("doc_id", "line")).union(near)
    if open_lines.limit(1).count():
        asking = own.join(small_side(open_lines.withColumn("asks", F.lit(True))), ["doc_id", "line"], "left")
        words = asking.where("asks").select(F.explode("rarest").alias("word")).distinct()
        asking = asking.withColumn("asks", F.coalesce("asks", F.lit(False)))
        rest = candidates(asking, least, None, small_side(stored(words, "open-words"))).distinct()
        repeated = repeated.union(verified(docs, stored(rest, "line-pairs"), least))
    return repeated.distinct()


def without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's text without the lines whose numbers are in removed_lines."""

    def cut(whole: str | None, gone: list[int] | None) -> str | None:
        if whole is None or gone is None:
            return whole
        numbers = set(gone)
        return "\n".join(line for i, line in enumerate(whole.split("\n")) if i not in numbers)

    for batch in slices(batches, "text"):
        at = batch.schema.get_field_index("text")
        texts = map(cut, batch.column("text").to_pylist(), batch.column("removed_lines").to_pylist())
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def remove_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with such lines taken out of text, and removed_lines: their numbers, null if there are none.

    doc_id names a document: rows that repeat one must be copies and lose the same lines. Null and empty texts stay. A
    column named removed_lines is replaced. An empty table gives an empty result.
    """
    by_doc = repeated_lines(docs, least).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("removed_lines"))
    by_doc = small_side(stored(by_doc, "removed-lines"), "removed_lines")
    docs = docs.drop("removed_lines")
    cut = docs.join(by_doc, "doc_id", "left").select(*docs.columns, "removed_lines")
    return cut.mapInArrow(without_lines, cut.schema)
