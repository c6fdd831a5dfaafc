"""The corpus pipeline's stages, on small texts made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(30))


def test_rows_with_null_or_repeated_ids_stay(spark, tmp_path):
    a, b, c, d, e, shared = map(sentence, range(6))
    passage = f"{shared} {sentence(6)}"
    rows = [(None, a), (None, b), (7, c), (7, d), (7, d), (9, e), (3, e), (None, e), (None, None), (5, f"{a[::-1]} {passage}"), (5, f"{b[::-1]} {passage}")]
    docs = spark.createDataFrame([(k, t, "xx", None, None) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
    found = sorted(((r.doc_id, r.text.strip()) for r in docs.collect()), key=repr)
    assert found == sorted([(None, a), (None, b), (7, c), (7, d), (3, e), (5, a[::-1]), (5, b[::-1])], key=repr)
