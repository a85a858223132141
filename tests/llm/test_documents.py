"""Operators on documents against brute force, on small made-up texts with nulls, ties, copies and clashing columns."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from velora.llm import classifier, forest, lines, mixing, packing, simhash, substrings
from velora.operators.components import components
from velora.llm.statistics import COUNTS, text_statistics

SCHEMA = "doc_id long, text string, source string, size string"


def texts(n=80, seed=1):
    """Made-up texts: random words, with shared passages, copies, near copies, nulls and odd white space."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(300)]

    def some(k):
        return [rng.choice(vocabulary) for _ in range(k)]

    passage, out = some(70), [None, "", " \n\t ", "one", "one two"]
    while len(out) < n:
        words = some(rng.randint(1, 160))
        if rng.random() < 0.3:
            words[5:5] = passage[: rng.randint(40, 70)]
        if rng.random() < 0.3 and out[-1]:
            words = out[-1].split()
            words[rng.randrange(len(words))] = "changed"
        out.append("".join(w + rng.choice(["  ", " ", " ", "\n"]) for w in words))
        if rng.random() < 0.1:
            out.append(out[-1])
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "b"][i % 4], "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_passages_equal_brute_force(docs, empty):
    first, found = {}, by_id(substrings.remove_repeated_passages(docs))
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        words = (r.text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), r.doc_id) < r.doc_id:
                gone[i : i + 50] = [True] * 50
        left = [w for w, g in zip(words, gone) if not g]
        assert (found[r.doc_id].n_words, found[r.doc_id].n_removed, found[r.doc_id].text) == (len(words), sum(gone), " ".join(left))
    assert any(r.n_removed for r in found.values())
    assert substrings.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize(("most", "large"), [(1, lines.LARGE), (4, lines.LARGE), (1, 3)])
def test_repeated_lines_equal_brute_force(docs, empty, most, large, monkeypatch):
    monkeypatch.setattr(lines, "LARGE", large)
    seen, expected = [], set()
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        for i, line in enumerate((r.text or "").split("\n")):
            words = set(line.split())
            if words:
                if any(len(words & s) >= 0.8 * len(words | s) - 1e-9 for s in seen):
                    expected.add((r.doc_id, i))
                seen.append(words)
    assert {tuple(r) for r in lines.repeated_lines(docs, most=most).collect()} == expected
    assert lines.remove_repeated_lines(empty).count() == 0


def test_removed_lines_leave_the_others(spark):
    df = spark.createDataFrame([(1, "a b\nc\n\na b"), (2, "c\nnew"), (3, None)], "doc_id long, text string")
    assert {k: r.text for k, r in by_id(lines.remove_repeated_lines(df)).items()} == {1: "a b\nc\n", 2: "new", 3: None}


def test_lines_of_a_large_word_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(lines, "LARGE", 10)
    word = 50 << 40
    met = spark.range(50).select(F.lit(word).alias("word"), F.col("id").alias("doc_id"), F.lit(0).alias("line"))
    groups = [{r.doc_id for r in rows} for rows in (g.rows for g in lines.split_large(met).groupBy("word").agg(F.collect_list(F.struct("doc_id")).alias("rows")).collect())]
    assert max(map(len, groups)) < 50 and all(any({a, b} <= g for g in groups) for a, b in combinations(range(50), 2))


def test_repeated_rows_keep_their_lines(spark):
    rows = [(1, "one two three four five\nsix"), (2, "seven eight nine ten eleven\none two three four five")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows * 3, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, rows[0][1])] * 3 + [(2, "seven eight nine ten eleven")] * 3


def test_near_duplicate_groups_equal_brute_force(docs, empty):
    found = by_id(simhash.near_duplicates(docs, distance=3))
    group = {i: i for i in found}
    for a, b in combinations(sorted(found), 2):
        if ((found[a].fingerprint ^ found[b].fingerprint) & (2**64 - 1)).bit_count() <= 3:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    assert {k: r.component_id for k, r in found.items()} == group
    assert simhash.near_duplicates(empty).count() == 0


def test_large_cells_link_the_same_nodes():
    rng = np.random.default_rng(2)
    bits = (rng.integers(0, 2**63) ^ (1 << rng.integers(0, 63, 300)) ^ (1 << rng.integers(0, 63, 300))).astype(np.int64)
    rows = {"cell": np.zeros(300, np.int64), "fingerprint": bits, "node": np.arange(300)}
    groups = []
    for small in (8, 1000):
        parent = list(range(300))
        for a, b in zip(*simhash.link_cells(rows, 3, small)):
            old, new = parent[a], parent[b]
            parent = [new if p == old else p for p in parent]
        groups.append({frozenset(np.flatnonzero(np.array(parent) == p).tolist()) for p in parent})
    assert groups[0] == groups[1]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix(docs, mixing.word_count(F.col("text"))).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    weights, total, open_sources, targets = {"a": 1, "b": 2, None: 3}, sum(sizes.values()), {"a", "b", None}, {}
    while open_sources:
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in full} or share
        open_sources = open_sources - full if full else set()
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert mixing.mix(empty, mixing.word_count(F.col("text"))).count() == 0


def test_repeated_documents_hold_the_words_taken(docs):
    mixed = mixing.mix(docs.drop("size"), mixing.word_count(F.col("text")))
    words = mixing.repeated(mixed).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == mixed.agg(F.sum("taken")).first()[0]


def test_packing_is_a_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, text = Tokenizer.from_file(path), packing.read_tokenizer(path)
    pieces = packing.cut_into_pieces(docs, text, capacity=64)
    packed = packing.pack(pieces, 80, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    lengths = packed.groupby("sequence_id")["length"]
    assert (packed["offset"] == lengths.cumsum() - packed["length"]).all() and lengths.sum().max() <= 64
    assert lengths.sum().mean() > 0.97 * 64
    for doc, own in packed.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(texts()[doc] or "", add_special_tokens=False).ids, 2]
    assert packing.packed_documents(empty, text).count() == 0


def test_fullest_choice_equals_brute_force():
    from collections import Counter

    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        chosen = packing.fill(sorted(set(lengths), reverse=True), Counter(lengths), 64)
        rest = sorted(lengths, reverse=True)[1:]
        best = max(sum(c) for k in range(len(rest) + 1) for c in combinations(rest, k) if sum(c) <= 64 - max(lengths))
        assert sum(chosen) == best + max(lengths) and not Counter(chosen) - Counter(lengths)


def test_statistics_of_odd_texts(spark, empty):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "é# b\n\né# b\né#  b"), (4, "a b c d e a b c d e x")], "doc_id long, text string")
    found = {k: tuple(r[c] for c in COUNTS) for k, r in by_id(text_statistics(df)).items()}
    assert found == {1: (0,) * 5, 2: (0,) * 5, 3: (6, 9, 3, 1, 0), 4: (11, 11, 0, 0, 10)}
    assert text_statistics(empty).count() == 0


def test_quality_models_on_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    stats = text_statistics(docs).cache()
    known = {r.doc_id: r.quality for r in labels.collect()}
    scored = [r for r in classifier.classify(stats, labels).collect() if r.held_out and r.doc_id in known]
    assert np.mean([r.predicted == known[r.doc_id] for r in scored]) > 0.95
    learned = labels.where(~classifier.held_out(F.col("doc_id")))
    unseen = forest.with_rules(forest.judge(stats, learned)).where(classifier.held_out(F.col("doc_id")) & ~F.col("base_failed"))
    assert np.mean([r.kept == bool(known[r.doc_id]) for r in unseen.collect() if r.doc_id in known]) > 0.95
    none = labels.limit(0)
    assert classifier.classify(stats, none).where("score < 1").count() == 0
    assert forest.judge(stats, none).where("anomalous").count() == 0


def test_isotonic_values_ascend():
    values = classifier.isotonic(np.arange(5), np.array([0.0, 1.0, 0.0, 0.5, 1.0]), np.ones(5))
    assert values.tolist() == [0.0, 0.5, 0.5, 0.5, 1.0]
