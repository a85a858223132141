"""The stages from documents to packed sequences on made-up documents, one after the other."""

import random
from collections import defaultdict

import corpus_pipeline


def test_all_stages(spark, tmp_path):
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 9))) for _ in range(3000)]

    def story():
        return "\n".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(6))

    texts = {i: story() for i in range(200)}
    texts |= {i: "BUY $$$ *** " * draw.randint(20, 40) for i in range(200, 260)}  # junk
    texts |= {i: texts[i - 300] for i in range(300, 320)}  # copies
    line = texts[5].split("\n")[2]
    texts |= {400: f"{story()}\n{line}\n{story()}", 401: None, 402: ""}
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), 7) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, size int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not 200 <= i < 260), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert set(docs.columns) >= {"doc_id", "text", "lang", "source", "n_chars"}
        left[i] = defaultdict(list)
        for r in docs.collect():
            assert (r.n_chars or 0) == len(r.text or "")
            left[i][r.doc_id].append(r.text)
    assert set(range(200)) | {400} <= set(left[0]) and not set(range(200, 260)) & set(left[0])
    assert all(left[0][i] == [texts[i]] for i in left[0])
    assert left[1][5] == [texts[5]] and line not in left[1][400][0] and len(left[1][400][0].split("\n")) == 12
    empty = [i for i, kept in left[2].items() if not kept[0]]  # copies have lost all their lines, so they are alike
    assert set(left[2]) - set(empty) == {*range(200), 400} and len(empty) == 1
    mixed = [i for i in left[3] if left[3][i]]
    assert set(mixed) <= set(left[2]) and any(len(t) > 1 for t in left[3].values())
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(mixed)
    for sequence in {r.sequence_id for r in pieces}:
        inside = sorted((r.offset, r.length) for r in pieces if r.sequence_id == sequence)
        assert [at for at, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))] and sum(n for _, n in inside) <= 4096
