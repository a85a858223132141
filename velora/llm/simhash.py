"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.operators.components import components
from velora.llm.runs import run_starts, whole_runs
from velora.session import stored

_SPACE = re.compile(rb"[ \t-\r]")

#: Cells with more fingerprints are compared in parts, each pair of parts in a task of its own.
CELL = 20_000


def _words(text: bytes, most: int) -> Iterator[list[bytes]]:
    """The words of the text, A-Z lower-cased, from pieces of about ``most`` bytes."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + most)
        to = space.start() if space else len(text)
        yield text[at:to].lower().split()
        at = to


def _ones(words: list[bytes], size: int) -> np.ndarray:
    """For each bit, in how many XXH64 hashes of the shingles it is set."""
    from xxhash import xxh64_intdigest

    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    joined = b" ".join(words)
    hashes = [xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(ends, ends[size:])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.add.reduce(bits, axis=0, dtype=np.int64)


def fingerprint(text: bytes, size: int, most: int = 1 << 20) -> int:
    """Each bit is the majority of that bit in the XXH64 hashes of all shingles; 0 without words.

    Pieces of about ``most`` bytes are added up, so memory beyond the text itself does not grow with its length.
    """
    ones, shingles, words = np.zeros(64, dtype=np.int64), 0, []
    for more in _words(text, most):
        words += more
        if len(words) >= size:
            ones += _ones(words, size)
            shingles += len(words) - size + 1
            words = words[len(words) - size + 1 :]
    if not shingles and words:
        ones, shingles = _ones(words, len(words)), 1
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of each whole text: A-Z lower-cased, shingles of ``size`` words.

    Texts with fewer words count as one shingle; null and empty ones get 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"", size) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def segment_masks(groups: int) -> list[int]:
    """The bits of each group of neighbouring 2-bit segments, 32 segments in all."""
    edges = [32 * i // groups for i in range(groups + 1)]
    return [((1 << 2 * b) - (1 << 2 * a)) for a, b in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def cells(nodes: DataFrame, distance: int, groups: int) -> DataFrame:
    """``nodes`` (fingerprint, node) with the cell of each grid that holds them.

    A fingerprint is embedded as the number of ones in each of its 32 segments. A bit that differs moves the
    embedding by at most 1, so the Manhattan distance there is a lower bound of the number of such bits. If
    it is at most ``distance``, so many groups of segments at most differ, and all others have equal
    counts. There is one grid for each choice of those others, and a pair in range shares a cell of one.
    """
    odd = F.lit(0x5555555555555555)
    low, high = F.col("fingerprint").bitwiseAND(odd), F.shiftrightunsigned("fingerprint", 1).bitwiseAND(odd)
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    chosen = [sum(c) for c in combinations(segment_masks(groups), groups - distance)]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(chosen)))
    return nodes.withColumn("counts", counts).select("fingerprint", "node", F.explode(keys).alias("cell"))


def split_large(members: DataFrame, most: int = CELL) -> DataFrame:
    """Deals cells with over ``most`` members to several, so that any two members still meet in one."""
    parts = members.groupBy("cell").count().where(F.col("count") > most).select("cell", F.ceil(F.col("count") / most).alias("parts"))
    members = members.join(parts, "cell", "left")
    own = F.pmod(F.xxhash64(F.lit(1), "fingerprint"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other))
    )
    whole = members.where("parts is null").select("fingerprint", "node", "cell")
    return whole.union(members.where("parts is not null").select("fingerprint", "node", F.explode(pairs)))


def link_cells(rows: dict[str, np.ndarray], distance: int, small: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links between nodes of the same cell within ``distance`` bits; enough of them to connect all such nodes."""
    bits, node, start = rows["fingerprint"].view(np.uint64), rows["node"], run_starts(rows["cell"])
    size = np.bincount(start, minlength=len(start))[start] if len(start) else start
    found: list[tuple[np.ndarray, np.ndarray]] = []
    at = np.arange(len(start))
    for step in range(1, small):
        later = at[(at - step >= start) & (size <= small)]
        later = later[np.bitwise_count(bits[later] ^ bits[later - step]) <= distance]
        found.append((node[later], node[later - step]))
    for first in np.flatnonzero((size > small) & (start == at)):
        own, names = bits[first : first + size[first]], node[first : first + size[first]]
        tree = np.arange(len(own))  # rows with equal numbers are connected
        for i in range(1, len(own)):
            near = np.flatnonzero(np.bitwise_count(own[:i] ^ own[i]) <= distance)
            trees, one = np.unique(tree[near], return_index=True)
            if len(trees):
                found.append((np.full(len(one), names[i]), names[near[one]]))
                tree[i] = trees[0]
                if len(trees) > 1:
                    tree[: i + 1][np.isin(tree[: i + 1], trees[1:])] = trees[0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_duplicates(docs: DataFrame, size: int = 3, distance: int = 3, groups: int = 6) -> DataFrame:
    """doc_id, fingerprint (long) and component_id: the smallest doc_id that links lead to, or its own.

    Fingerprints that differ in at most ``distance`` bits are linked. Equal fingerprints are one node, so
    copies are never paired. More ``groups`` make finer cells, for more documents, and more of
    them. Equal doc_ids with different texts keep a row each. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, size), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "cell"):
            a, b = link_cells(rows, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    members = split_large(cells(nodes, distance, groups)).repartition("cell").sortWithinPartitions("cell")
    found = components(members.mapInArrow(link, "a long, b long"))
    named = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
