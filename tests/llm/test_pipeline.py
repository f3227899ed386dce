"""Stages of the corpus pipeline on texts made up for the test."""

import corpus_pipeline as cp

QUESTION = "What is 12 times 15 minus the age of the captain?"


def kept(stage, spark, docs, folder=""):
    out = stage(spark, docs, str(folder))
    assert out.columns == docs.columns
    return {r.doc_id: r for r in out.collect()}


def test_only_questions_of_some_words_drop_documents(spark, documents, tmp_path):
    items = [(1, "The"), (2, QUESTION), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents([(1, "The weather was fine."), (2, f"They asked: {QUESTION} Nobody knew."), (3, None), (4, "")])
    assert set(kept(cp.drop_leaks, spark, docs, tmp_path)) == {1, 3, 4}


def test_one_of_each_group_of_copies_stays(spark, documents):
    docs = documents([(5, "one two three four five six"), (2, "One two three four  five six"), (3, "something else"), (4, None)])
    assert set(kept(cp.drop_near_duplicates, spark, docs)) == {2, 3, 4}


def test_masking_keeps_the_rest_of_the_text(spark, documents):
    got = kept(cp.mask_personal_data, spark, documents([(1, "Write to ann@example.com today."), (2, "Nothing here."), (3, None)]))
    assert "ann@example.com" not in got[1].text
    assert got[1].text.startswith("Write to ") and got[1].text.endswith(" today.")
    assert got[1].n_chars == len(got[1].text)
    assert got[2].text == "Nothing here."
