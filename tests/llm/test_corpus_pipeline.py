"""The pipeline: what each stage drops and keeps, over a whole table and over odd rows."""

from __future__ import annotations

import corpus_pipeline as C


def test_stages_over_the_whole_table(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    good = {r[0] for r in spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id").collect()}
    columns, seen = docs.columns, {}
    for name, stage in C.STAGES[:-1]:
        stage(spark, docs, sf001).write.parquet(f"{tmp_path}/{len(seen)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(seen)}")
        assert docs.columns == columns
        seen[name] = {r[0] for r in docs.select("doc_id").collect()}
    assert len(good - seen["language"]) <= 0.02 * len(good)
    assert seen["language"] > seen["quality"] > seen["near duplicates"] >= seen["repeated passages"]
    pieces = C.training_sequences(spark, docs, sf001)
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == seen["repeated passages"]


def test_odd_rows(spark, docs, odd_dir):
    assert C.run(spark, odd_dir).count() > 0
    table = docs([(1, None), (2, ""), (3, "x")])
    for _, stage in C.STAGES:
        assert stage(spark, docs([]), odd_dir).count() == 0
        stage(spark, table, odd_dir).count()
