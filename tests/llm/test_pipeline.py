"""The corpus pipeline and its stages on documents made up for the tests."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from gridlens.llm import stages


@pytest.fixture
def corpus(spark, docs, prose):
    """Documents with an extra column, among them two texts under one doc_id, near copies, junk, nulls and repeated lines."""
    base = prose(200)
    rows = [(i, f"{prose(80)}\n{prose(60)}") for i in range(40)]
    rows += [(100, base), (101, base + " end"), (102, None), (103, ""), (None, prose(50)), (104, "too short"), (7, prose(90)), (105, "\n".join([rows[3][1].split("\n")[0], prose(70)]))]
    return rows, docs(rows)


def test_lines_go_by_document_not_by_id(spark, corpus):
    rows, table = corpus
    found = stages.distinct_lines(spark, table, "")
    assert found.columns == table.columns
    texts = sorted(r["text"] for r in found.where("doc_id = 7").collect())
    assert texts == sorted(text for i, text in rows if i == 7)
    assert found.where("doc_id = 105").first()["text"] == rows[-1][1].split("\n")[1]
    assert found.where("doc_id = 102").count() == 1 and found.count() == len(rows) - 1  # 101 nearly equals 100


def test_near_copies_leave_one_document(spark, corpus):
    found = stages.distinct_documents(spark, corpus[1], "")
    assert found.columns == corpus[1].columns
    ids = [r["doc_id"] for r in found.collect()]
    assert 100 in ids and 101 not in ids and ids.count(7) == 2


def test_mix_keeps_copies_apart(spark, docs, prose, monkeypatch):
    table = docs([(i, prose(300)) for i in range(60)]).withColumn("source", F.when(F.col("doc_id") < 10, "a").otherwise("b"))
    mixed = [r["doc_id"] for r in stages.mixed_documents(spark, table, "").coalesce(1).collect()]
    assert set(mixed) <= set(range(60)) and len(mixed) > len(set(mixed))
    assert all(x != y for x, y in zip(mixed, mixed[1:], strict=False))
    assert stages.mixed_documents(spark, table.limit(0), "").columns == table.columns


def test_whole_pipeline(spark, corpus, tmp_path):
    rows, table = corpus
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in pieces.collect()}
    assert ids <= {i for i, _ in rows} and len(ids) > 20 and not ids & {102, 103, 104, None}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near duplicates", "source mix", "packing"]


def test_pipeline_without_documents(spark, docs, tmp_path):
    docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
