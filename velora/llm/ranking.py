"""The best documents for each of many questions, by words, with the Best Position Algorithm."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.llm.stored import small_side
from velora.llm.words import slices
from velora.session import stored

#: A term is a run of ASCII letters, digits and characters beyond ASCII, here as UTF-8 bytes.
TERM = rb"[0-9A-Za-z\x80-\xff]"
#: Texts are read in parts of about a million bytes that end where no term goes on.
PARTS, TERMS = re.compile(rb"(?s).{1,1000000}(?!%b)|%b+" % (TERM, TERM)), re.compile(TERM + rb"+")
#: Terms of the questions are marked in so many cells, whatever their number.
CELLS = 1 << 20
#: About how many terms of documents are searched in one task.
SHARD = 1_000_000
#: About how many items search there.
ITEMS = 10_000


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs; only A-Z are lower-cased."""
    counts: Counter[bytes] = Counter()
    for part in PARTS.findall(text):
        counts.update(TERMS.findall(part.lower()))
    return counts


def _texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col(key).cast("long").alias(key), F.col("text").cast("binary").alias("text"))


def counted_terms(rows: DataFrame, key: str, cells: np.ndarray | None = None) -> DataFrame:
    """``key``, length (terms with repeats), and the different terms of each text with their numbers of occurrences.

    If ``cells`` are given, terms whose cell is not marked are left out, though they count for the length.
    """
    marked = None if cells is None else rows.sparkSession.sparkContext.broadcast(np.packbits(cells).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if marked is None else np.unpackbits(np.frombuffer(marked.value, np.uint8)).tobytes()
        for batch in slices(batches, "text"):
            lengths, found = [], []
            for text in batch.column("text").to_pylist():
                counts = term_counts(text or b"")
                lengths.append(counts.total())
                found.append([(term.decode("utf-8", "replace"), n) for term, n in counts.items()
                              if wanted is None or wanted[crc32(term) % CELLS]])
            terms = pa.array([[{"term": term, "tf": n} for term, n in row] for row in found], kind)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(lengths, pa.int64()), terms], names=[key, "length", "terms"])

    kind = pa.list_(pa.struct([("term", pa.string()), ("tf", pa.int64())]))
    return _texts(rows, key).mapInArrow(run, f"{key} long, length long, terms array<struct<term string, tf long>>")


def marked_cells(terms: DataFrame) -> np.ndarray:
    """Which of the CELLS hold a term."""
    found = terms.select((F.crc32(F.col("term").cast("binary")) % CELLS).alias("cell")).distinct().toPandas()["cell"]
    cells = np.zeros(CELLS, dtype=bool)
    cells[found.to_numpy(np.int64)] = True
    return cells


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to before its end."""
    sizes = np.maximum(ends - starts, 0)
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ImpactLists:
    """For each term its documents by falling impact, and for each document its places in these lists."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((docs, -impacts, terms))
        self.impacts = impacts[order]
        self.terms, self.lists = np.unique(terms[order], return_inverse=True)
        self.starts = np.searchsorted(self.lists, np.arange(len(self.terms) + 1))
        self.ids, self.docs = np.unique(docs[order], return_inverse=True)
        self.places = np.argsort(self.docs, kind="stable")
        self.doc_starts = np.searchsorted(self.docs[self.places], np.arange(len(self.ids) + 1))

    def best(self, terms: np.ndarray, k: int, step: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest sums of impacts over the terms, ties to smaller ids, and these sums.

        All lists are read from the top at one pace. A document that turns up is looked up in all other lists too, and its
        places there count as seen. The best position of a list is the last one up to which all are seen. Documents not met
        yet lie behind it in every list, so none scores more than the impacts there add up to: reading stops once
        that is strictly below the kth score.
        """
        lists = np.flatnonzero(np.isin(self.terms, terms))
        starts, ends = self.starts[lists], self.starts[lists + 1]
        asked, met = np.isin(np.arange(len(self.terms)), lists), np.zeros(len(self.ids), dtype=bool)
        seen, best = np.zeros(len(self.impacts), dtype=bool), starts.copy()
        found, sums, at = np.zeros(0, np.int64), np.zeros(0, np.int64), starts
        while (at < ends).any():
            docs = np.unique(self.docs[_spans(at, np.minimum(at + step, ends))])
            docs, at, step = docs[~met[docs]], at + step, step * 2
            if len(docs):
                met[docs] = True
                places = self.places[_spans(self.doc_starts[docs], self.doc_starts[docs + 1])]
                places = places[asked[self.lists[places]]]
                seen[places] = True
                first = np.flatnonzero(np.diff(self.docs[places], prepend=-1))
                found, sums = np.concatenate([found, docs]), np.concatenate([sums, np.add.reduceat(self.impacts[places], first)])
            for i, end in enumerate(ends):  # to the first place not seen
                rest = seen[best[i] : end]
                if len(rest):
                    gap = rest.argmin()
                    best[i] += len(rest) if rest[gap] else gap
            unmet = self.impacts[best[best < ends] - 1].sum()
            if len(sums) >= k and np.partition(sums, -k)[-k] > unmet:
                break
        order = np.lexsort((found, -sums))[:k]
        return self.ids[found[order]], sums[order]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each item's k best documents by the words they share.

    docs: doc_id and text; items: item_id and text; other columns are not read. A term's impact in a document grows with its
    occurrences there, and falls with the document's length and with the number of documents that hold it. All scores are whole
    numbers. Only scores above 0 count; equal ones go by doc_id. Null texts have no terms. Rows without
    an id take no part; of several documents with one doc_id one counts; items with one item_id are one item with all
    their terms. Without a shared term, or with an empty table, there is no row.

    Documents are dealt to shards by a hash, and every item searches every shard; a shard passes on k documents at most.
    """
    asked = counted_terms(items.where("item_id is not null"), "item_id").select("item_id", F.explode("terms.term").alias("term"))
    asked = stored(asked.distinct(), "item-terms")
    counted = counted_terms(docs.where("doc_id is not null"), "doc_id", marked_cells(asked)).where("length > 0")
    counted = stored(counted.dropDuplicates(["doc_id"]), "term-counts")
    n_docs, length, n_postings = counted.agg(F.count("*"), F.sum("length"), F.sum(F.size("terms"))).first()
    n_items = asked.agg(F.count_distinct("item_id")).first()[0]
    shards, groups = max(1, -(-(n_postings or 0) // SHARD)), max(1, -(-n_items // ITEMS))

    postings = counted.select("doc_id", "length", F.inline("terms"))
    holding = postings.groupBy("term").agg(F.count("*").alias("df")).join(asked.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log((2.0 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    weights = small_side(stored(holding.select("term", weight.alias("weight"), F.monotonically_increasing_id().alias("number")), "term-weights"))

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    relative = f"(50 + (50 * length * {n_docs}L) div {length or 1}L)"
    impact = F.expr(f"weight * ((1000000000L * tf) div (1000 * tf + 20 * {relative}))")
    held = postings.join(weights, "term").select("doc_id", "number", impact.alias("impact")).where("impact > 0").select(
        "*", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), everywhere(groups).alias("part")
    )
    questions = asked.join(weights, "term").groupBy("item_id").agg(F.collect_list("number").alias("numbers")).select(
        "*", everywhere(shards).alias("shard"), F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("part")
    )

    def search(held: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held):
            lists = ImpactLists(*(held[c].to_numpy() for c in ("number", "doc_id", "impact")))
            for item, numbers in zip(questions["item_id"], questions["numbers"]):
                ids, scores = lists.best(numbers, k)
                found.append(pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"item_id": [], "doc_id": [], "score": []}, dtype="int64")

    best = held.groupBy("shard", "part").cogroup(questions.groupBy("shard", "part")).applyInPandas(
        search, "item_id long, doc_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
