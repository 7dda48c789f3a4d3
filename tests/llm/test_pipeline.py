"""Stages of the corpus pipeline on made-up tables with null and repeated ids."""

import random

import corpus_pipeline


def test_poor_and_toxic_rows_are_dropped_one_by_one(spark, tmp_path):
    rng = random.Random(10)
    good = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "eta"], k=30)) for _ in range(200)]
    bad = [" ".join(w + "$$$ vermin" for w in t.split()) for t in good]
    rows = [*enumerate(good), *enumerate(bad, 200)]
    spark.createDataFrame([(i, int(i < 200), int(i >= 200)) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    odd = [(None, good[0]), (None, bad[0]), (900, good[1]), (900, bad[1])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    for stage in (corpus_pipeline.keep_good_texts, corpus_pipeline.drop_toxic_texts):
        kept = stage(spark, docs, str(tmp_path))
        assert sorted(map(tuple, kept.filter("doc_id is null or doc_id = 900").collect()), key=str) == sorted([odd[0], odd[2]], key=str)


def test_one_row_of_each_group_is_kept(spark, tmp_path):
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (3, "one"), (3, "two"), (None, "three"), (None, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[2], *rows[4:]], key=str)
