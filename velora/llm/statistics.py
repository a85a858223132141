"""Statistics of whole texts that quality models and rules judge: counts and shares, never words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.words import Hasher, Words, mix, slices

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [
    "log_words", "word_length", "symbols", "dup_lines", "repeats", "capitals", "digits", "marks", "stops", "other_letters",
    "line_words", "echoes",
]
_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?\"'()[]{}/\\@=+-_~^:;"


def _is(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


def repeated_words(t: Words, hashes: np.ndarray, hasher: Hasher, size: int = 5) -> np.ndarray:
    """Which words lie in a window of ``size`` words that their text holds twice or more."""
    at = np.flatnonzero(t.within(size))
    windows = mix(hasher.window_hashes(hashes, size)[at] + t.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[at[twice]] += 1
    edges[at[twice] + size] -= 1
    return np.cumsum(edges)[:-1] > 0


def duplicate_lines(t: Words, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines with a word, and those of them that equal an earlier line."""
    line, n = t.line(), len(t.first) - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    doc, breaks = t.doc[first], np.flatnonzero(t.data == 10)
    edges = np.concatenate([[-1], breaks, [len(t.data)]])
    after = np.searchsorted(breaks, t.starts[first])
    start = np.maximum(edges[after] + 1, t.text_starts[doc])
    end = np.minimum(edges[after + 1], t.text_starts[doc + 1])
    keys = mix(hasher.span_hashes(t, start, end) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    lines = np.bincount(doc, minlength=n)
    return lines, lines - np.bincount(doc[np.unique(keys, return_index=True)[1]], minlength=n)


def measure(t: Words, hasher: Hasher) -> dict[str, np.ndarray]:
    """All of COUNTS and SHARES for each text of a batch."""

    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[t.text_starts])

    def count(chars: bytes) -> np.ndarray:
        return total(_is(chars)[t.data])

    words = np.diff(t.first)
    hashes = hasher.word_hashes(t)
    repeats = repeated_words(t, hashes, hasher)
    echoes = np.concatenate([[0], np.cumsum((hashes == np.roll(hashes, 1)) & (t.doc == np.roll(t.doc, 1)))])
    n_repeats = np.diff(np.concatenate([[0], np.cumsum(repeats)])[t.first])
    spaces = count(b" \t\n\x0b\x0c\r")
    letters = total((t.data & 0xC0) != 0x80)
    lines, dup_lines = duplicate_lines(t, hasher)
    symbols, chars = count(_SYMBOLS), letters - spaces
    per_word, per_char = 1 / np.maximum(words, 1), 1 / np.maximum(chars, 1)
    return {
        "n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": n_repeats, "log_words": np.log1p(words), "word_length": chars * per_word,
        "symbols": symbols * per_char, "dup_lines": dup_lines / np.maximum(lines, 1), "repeats": n_repeats * per_word,
        "capitals": count(bytes(range(65, 91))) * per_char, "digits": count(b"0123456789") * per_char,
        "marks": count(_MARKS) * per_char, "stops": count(b".,") * per_word, "other_letters": total(t.data >= 0xC0) * per_char,
        "line_words": np.log1p(words / np.maximum(lines, 1)), "echoes": np.diff(echoes[t.first]) * per_word,
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id with COUNTS (longs) and SHARES (doubles) of each whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            found = measure(Words(batch.column("text")), hasher)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in COUNTS),
                 *(pa.array(found[c], pa.float64()) for c in SHARES)], names=["doc_id", *COUNTS, *SHARES],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    columns = ["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in SHARES)]
    return texts.mapInArrow(run, ", ".join(columns))
