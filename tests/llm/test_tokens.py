"""Token counts against the tokenizer library."""

import os
import random
from pathlib import Path

import pytest

from velora.llm.tokens import TokenCounts, count_tokens


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def library_count(tokenizer_json):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_character_counts_as_in_the_library(tokenizer_json):
    known, expected = TokenCounts(tokenizer_json), library_count(tokenizer_json)
    for first in range(0, 0x20000, 64):
        text = "".join(f"a{chr(c)}b {chr(c)}  {chr(c)} 1{chr(c)}" for c in range(first, first + 64) if not 0xD800 <= c < 0xE000)
        assert known.count(text) == expected(text), hex(first)


def test_random_texts_count_as_in_the_library(tokenizer_json):
    known, expected = TokenCounts(tokenizer_json, most=50), library_count(tokenizer_json)
    pieces = ["the", "aaaa", " ", "  ", "\n", "\t ", "\xa0", "\x1c", "'s", "'LL", "é", "漢字", "١٢", "12345", "!?", "_", "<|endoftext|>", "<|endof", "　", "😀"]
    draw = random.Random(3)
    for _ in range(2000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 30)))
        assert known.count(text) == expected(text), repr(text)


def test_table(spark, tokenizer_json):
    expected = library_count(tokenizer_json)
    texts = [None, "", " ", "one two", "one two", "x" * 100_000, "word, and another. " * 60_000, "ab\n" * 342]
    docs = spark.createDataFrame([(i, t, "n", 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string, n_bytes int")
    found = {r.doc_id: tuple(r)[1:] for r in count_tokens(docs, tokenizer_json).collect()}
    assert found == {i: (len((t or "").encode()), n := expected(t or ""), n > 1024) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), tokenizer_json).count() == 0
