"""Each stage of the corpus pipeline keeps what it should, also on rows that should not occur."""

from __future__ import annotations

import os

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(60))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", None if text is None else len(text)) for i, text in rows], COLUMNS)


def kept(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    other, third = LONG[::-1], " ".join(f"item{i * 7}" for i in range(50))
    rows = [(5, LONG), (3, LONG), (3, LONG), (None, LONG), (3, other), (None, third), (None, third), (8, None), (9, ""), (None, None)]
    docs = documents(spark, rows)
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == sorted([(3, LONG), (3, other), (None, third), (8, None)], key=str)
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where("false"), "").count() == 0


def test_documents_with_benchmark_passages_go(spark, workdir):
    passage = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([("a", passage), (None, None)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = documents(spark, [(1, f"{LONG} {passage}"), (2, LONG), (2, LONG), (None, passage), (None, None), (4, "")])
    found = corpus_pipeline.drop_benchmark_texts(spark, docs, workdir)
    assert found.columns == docs.columns
    assert kept(found) == sorted([(2, LONG), (2, LONG), (None, None), (4, "")], key=str)


def test_personal_data_is_masked_and_lengths_follow(spark):
    # The address is made up for this test.
    docs = documents(spark, [(1, "write to ann@example.org today"), (None, "nothing here"), (2, None), (3, "")])
    found = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert found.schema == docs.schema
    assert kept(found) == sorted([(1, "write to [EMAIL] today"), (None, "nothing here"), (2, None), (3, "")], key=str)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found.collect())


def test_all_stages_run_over_a_folder_of_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    total = spark.read.parquet(f"{folder}/documents.parquet").count()
    found = corpus_pipeline.run(spark, folder)
    assert 0 < found.count() < total and found.where("n_tokens is null or n_tokens * 4 <> octet_length(ids)").count() == 0
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near_duplicates", "benchmark", "personal_data", "token_ids"]
