"""Token counts of whole texts by byte-pair merging, without building any token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.words import slices

#: White space of Unicode. No token holds a character followed by white space unless both are white space.
SPACE = "\t-\r \x85\xa0  -     　"


def symbols_left(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain after merging the adjacent pair of lowest rank, the leftmost first, until none has a rank.

    ranks: multiples of 2**32. A heap holds rank plus place of the pairs. ``after`` and ``before`` link the symbols, so a
    merge costs two new pairs; a pair taken from the heap counts only if it still stands at its place.
    """
    parts: list[str] = list(symbols)
    n = left = len(parts)
    heap = [ranks[pair] + i for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
    if not heap:
        return n
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        found = heappop(heap)
        i = found & 0xFFFFFFFF
        j = after[i]
        if j >= n or ranks.get((parts[i], parts[j])) != found - i:
            continue
        merged = parts[i] = parts[i] + parts[j]
        parts[j] = ""  # no pair with it has a rank
        after[i] = k = after[j]
        left -= 1
        if k < n:
            before[k] = i
            if (rank := ranks.get((merged, parts[k]))) is not None:
                heappush(heap, rank + i)
        if (h := before[i]) >= 0 and (rank := ranks.get((parts[h], merged))) is not None:
            heappush(heap, rank + h)
    return left


class TokenCounts(dict):
    """The token count of each stretch of text seen so far: white space and the characters up to the next white space.

    For byte-level BPE tokenizers without a normalizer. The tokenizer itself splits a new stretch into words
    of one symbol per byte. Stretches and words are forgotten when there are over ``most`` of them.
    """

    def __init__(self, tokenizer_json: str, most: int = 1 << 20):
        from tokenizers import Tokenizer

        super().__init__()
        rules = json.loads(tokenizer_json)
        model, added = rules["model"], rules["added_tokens"]
        plain = not any(model.get(x) for x in ("dropout", "ignore_merges", "end_of_word_suffix", "continuing_subword_prefix"))
        splits = rules["pre_tokenizer"] or {}
        if model["type"] != "BPE" or not plain or rules["normalizer"] or splits.get("type") != "ByteLevel" or splits["add_prefix_space"]:
            raise ValueError("only byte-level BPE without a normalizer or a prefix can be counted")
        if any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added):
            raise ValueError("added tokens must be found as they are")
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.ranks = {(a, b): rank << 32 for rank, (a, b) in enumerate(pairs)}
        self.split, self.words, self.most = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str, {}, most
        names = sorted((re.escape(token["content"]) for token in added), key=len, reverse=True)
        self.special = re.compile("|".join(names) or "(?!)")
        self.stretches = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall

    def __missing__(self, stretch: str) -> int:
        found = 0
        for word, _ in self.split(stretch):
            if word not in self.words:
                self.words[word] = symbols_left(word, self.ranks)
            found += self.words[word]
        self[stretch] = found
        return found

    def count(self, text: str) -> int:
        """The tokens of a text; a special string in it is one token, and parts the text."""
        parts = self.special.split(text)
        if len(self) + len(self.words) > self.most:
            self.clear()
            self.words.clear()
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.stretches(part))) for part in parts)


@lru_cache(1)
def token_counts(tokenizer_json: str) -> TokenCounts:
    """The store of this process, so that later tasks know the words of earlier ones."""
    return TokenCounts(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each text.

    docs: doc_id and text; other columns are not read. tokenizer_json: the text of a tokenizer file, see ``TokenCounts``;
    it travels with the job. Each row is counted on its own, repeated ones too. A null text counts as empty, with no
    tokens. A text is never cut, so a task needs memory for its longest text, most of all if that has no white space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_counts(shared.value)
        for batch in slices(batches, "text"):
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            counts = [known.count(text.decode("utf-8", "replace")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
