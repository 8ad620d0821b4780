"""All stages of the corpus pipeline on a small table (all texts are made up)."""

import corpus_pipeline
from hirelens.session import new_workspace


def test_stages_keep_clean_documents_and_pack_them(spark):
    folder = new_workspace(spark, "pipeline-test")
    story = " ".join(f"word{i}" for i in range(120))
    texts = {1: story, 2: story.upper(), 3: story + " and an end", 4: "Write to someone@example.org about the garden.", 5: "", 6: None, 7: "long " * 3_000}
    rows = [(i, text, "en", "s", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (4, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    # Of equal texts the largest id stays, of near copies the smallest.
    assert {r["doc_id"] for r in pieces} == {2, 4, 6, 7}
    for sequence in {r["sequence_id"] for r in pieces}:
        placed = sorted((r["offset"], r["length"]) for r in pieces if r["sequence_id"] == sequence)
        assert [offset for offset, _ in placed] == [sum(length for _, length in placed[:i]) for i in range(len(placed))]
        assert sum(length for _, length in placed) <= 2048


def test_stages_keep_columns_named_like_their_own_results(spark):
    names = ["kept", "keep_id", "group_size", "text_sha256", "dropped", "pii", "score", "component_id"]
    docs = spark.createDataFrame([(i, f"a plain text with number {i} and some words", *names) for i in range(3)],
                                 "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    folder = new_workspace(spark, "clashing-names")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and all(list(r)[2:] == names for r in after.collect())
        assert after.count() == 3
    assert corpus_pipeline.pack(spark, docs, folder).count() == 3
