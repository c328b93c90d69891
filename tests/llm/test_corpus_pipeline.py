"""Stages of the corpus pipeline on small rows. All texts here are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from corpus_pipeline import one_of_each_group, without_benchmark_items, without_shared_lines

COPIED = "\n\n".join(f"line {i} of a text that many documents hold" for i in range(30))
OWN = "\n".join(f"sentence {i} of a long report that nobody else has written down so far" for i in range(9))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, COPIED) for i in range(3, 28)] + [(1, "a text of its own\nwith two lines"), (2, ""), (60, None), (61, None)]
    rows += [(100 + i, f"{COPIED}\nand line {i} of its own") for i in range(25)]
    rows += [(200, f"{OWN}\nline 3 of a text that many documents hold"), (200, f"{OWN}\nline 3 of a text that many documents hold")]
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")


def test_each_group_of_copies_leaves_one_whole_text(spark, docs):
    cleaned = without_shared_lines(spark, docs, "")
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    found = {r.doc_id: r for r in one_of_each_group(spark, cleaned, "").collect()}
    assert found.keys() == {1, 2, 3, 60, 61, 200}
    assert found[3].text == COPIED and found[1].text == "a text of its own\nwith two lines" and found[2].text == ""
    assert found[200].text == OWN and found[200].n_chars == len(OWN)


def test_documents_with_a_benchmark_item_go(spark, docs, tmp_path):
    item = "which of the seven bridges in the old town was built first and by whom was it paid for"
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = spark.createDataFrame([(900, f"{OWN} {item} {OWN}", 1)], docs.schema)
    found = without_benchmark_items(spark, docs.union(leaked), str(tmp_path))
    assert found.columns == docs.columns
    assert found.where("doc_id = 900").isEmpty() and found.count() == docs.count()


def test_run_writes_every_stage_and_returns_the_last(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:3])
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, 3, 60, 61, 200}
