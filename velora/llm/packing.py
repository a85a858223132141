"""Pack tokenized documents into sequences of a fixed capacity with little padding."""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.words import slices

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"
#: About how many pieces are packed together in one task.
GROUP = 20_000


class WordIds(dict):
    """The token ids of each word seen so far, as little-endian unsigned 32-bit numbers.

    For lower-casing BPE tokenizers that drop white space and split letters from punctuation, so that
    a word can be encoded on its own and a run of ASCII letters by the merges alone. The store is
    emptied when it holds ``most`` words.
    """

    def __init__(self, tokenizer_json: str, most: int = 1 << 19):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most

    def __missing__(self, word: bytes) -> bytes:
        letters = word.lower().rstrip(b".,;:!?*$%&#")
        if not letters.isalpha():
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            found = array("I", ids).tobytes()
        elif letters == word:
            found = array("I", [t.id for t in self.tokenizer.model.tokenize(word.decode())]).tobytes()
        else:
            tail = word[len(letters) :]
            found = self[letters] + (self[tail] if tail else b"")
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def cut_into_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """The token ids of each text followed by ``end_id``, cut into pieces of at most ``capacity`` tokens.

    tokenizer_json: the text of a tokenizer file (it travels with the job, so executors need no such
    file) for which words can be encoded on their own, see ``WordIds``.
    Returns doc_id, start (ids of the document before the piece), length, doc_tokens (of the whole
    document) and ids (binary, little-endian unsigned 32-bit). Null and empty texts give the end id alone;
    equal rows are cut each on its own. All pieces but a document's last are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known, end = WordIds(shared.value), np.array([end_id], dtype="<u4").tobytes()
        for batch in slices(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = known.encode(text or b"") + end
                total = len(ids) // 4
                rows += [(doc, at, min(capacity, total - at), total, ids[4 * at : 4 * (at + capacity)])
                         for at in range(0, total, capacity)]
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*rows), types)],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, PIECE)


def fill(lengths: list[int], counts: Counter, capacity: int) -> list[int]:
    """The multiset of available lengths, the longest one included, whose sum comes closest to the capacity.

    Subset sums are the set bits of one integer. ``steps`` keeps them after each copy of a length
    was offered, so the way back from the best sum tells how many of each length it holds.
    lengths: those with a count above zero, longest first.
    """
    longest, limit = lengths[0], capacity - lengths[0]
    mask, sums, steps = (1 << (limit + 1)) - 1, 1, []
    for length in lengths:
        if length > limit:
            continue
        for _ in range(min(counts[length] - (length == longest), limit // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
            if sums >> limit:
                break
        if sums >> limit:
            break
    best, chosen = sums.bit_length() - 1, [longest]
    for length, before in reversed(steps):
        if not before >> best & 1:
            chosen.append(length)
            best -= length
    return chosen


def fill_all(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the number of its sequence and its offset there; minimum slack, longest first."""
    order = np.argsort(-lengths, kind="stable")
    waiting: dict[int, list[int]] = {}
    for i in order[::-1].tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    counts = Counter({length: len(rows) for length, rows in waiting.items()})
    left = sorted(counts, reverse=True)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while left:
        chosen = Counter(fill(left, counts, capacity))
        for _ in range(min(counts[length] // n for length, n in chosen.items())):  # the same choice while it lasts
            at = 0
            for length, n in chosen.items():
                for _ in range(n):
                    row = waiting[length].pop()
                    sequence[row], offset[row] = number, at
                    at += length
                counts[length] -= n
            number += 1
        if any(counts[length] == 0 for length in chosen):
            left = [length for length in left if counts[length]]
    return sequence, offset


def pack(pieces: DataFrame, n_docs: int, capacity: int = 4096, group: int = GROUP) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each one lies among gapless sequences.

    pieces: doc_id, start, length (1 to ``capacity``) and any other columns, which are kept; columns
    named sequence_id or offset are replaced. n_docs: about how many documents there are; it sets how
    many groups the pieces are dealt to by a hash of doc_id. Each group is packed in one task,
    so a few sequences per group may stay partly empty. The same input gives the same sequences, up to
    which of several equal rows comes first. An empty table gives an empty result.
    """
    groups = max(1, -(-n_docs // group))
    pieces = pieces.drop("sequence_id", "offset")
    dealt = F.pmod(F.xxhash64(F.lit(11), "doc_id", "start"), F.lit(groups))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows.pop("sequence_id").iloc[0])
        rows = rows.sort_values(["doc_id", "start"], kind="stable", ignore_index=True)
        sequence, rows["offset"] = fill_all(rows["length"].to_numpy(), capacity)
        rows.insert(len(rows.columns) - 1, "sequence_id", sequence * groups + number)
        return rows

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.withColumn("sequence_id", dealt).groupBy("sequence_id").applyInPandas(
        place, f"{schema}, sequence_id long, offset long"
    )


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file on the driver's machine."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def packed_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its place and the checksum of its ids."""
    pieces = cut_into_pieces(docs, tokenizer_json, capacity, end_id).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, docs.count(), capacity).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
