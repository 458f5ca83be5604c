"""The pipeline on small documents made up for the test, each stage with something to drop."""

import random

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(800)]

    def text():
        return " ".join(rng.choices(words, k=120)) + "."

    good = [text() for _ in range(60)]
    copied = good[0].split(" ")
    copied[60] = "changed"
    texts = [*good, "too short", None, good[1], "  ".join(good[2].split(" ")), " ".join(copied)]
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in placed} == set(range(60))
    windows: dict = {}
    for r in placed:
        windows[r["sequence_id"]] = windows.get(r["sequence_id"], 0) + r["length"]
    assert max(windows.values()) <= 2048
    assert sum(windows.values()) == sum({r["doc_id"]: r["doc_tokens"] for r in placed}.values())


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
