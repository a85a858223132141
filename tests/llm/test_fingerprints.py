"""Fingerprints of texts against a plain version of their definition."""

import random
import re

from xxhash import xxh64_intdigest

from velora.llm import simhash


def plain(text: str, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    draw = random.Random(3)
    texts = ["", " \n", "One", "ÄRGER Two", "a b c", "a  b\tc\x0bd", "x\xa0y   z\x85 É", "same " * 50, "w" * 5000]
    texts += ["".join(draw.choice("aB é\n ") for _ in range(draw.randrange(400))) for _ in range(40)]
    for text in texts:
        for size in (1, 3):
            for most in (1, 7, 1 << 20):
                assert simhash.fingerprint(text.encode(), size, most) == plain(text, size)


def test_a_long_text_takes_little_memory_beyond_itself():
    import tracemalloc

    text = b" ".join(b"word%d" % (i % 99_991) for i in range(1_500_000))
    tracemalloc.start()
    found = simhash.fingerprint(text, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == simhash.fingerprint(text, 3, len(text)) and peak < 120_000_000


def test_null_and_empty_texts_have_no_bits(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b c d"), (3, "a b c d")], "doc_id long, text string")
    found = sorted((r.doc_id, r.fingerprint % 2**64) for r in simhash.fingerprints(docs).collect())
    assert found == [(1, 0), (2, 0), (3, plain("a b c d", 3)), (3, plain("a b c d", 3))]
