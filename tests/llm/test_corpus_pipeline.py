"""The corpus pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline


def test_stages_get_long_texts_in_small_batches(spark, tmp_path, monkeypatch):
    spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 800) AS text").write.parquet(str(tmp_path / "documents.parquet"))

    def sizes(_, docs, tables_dir):
        return docs.mapInArrow(lambda batches: (b.select(["doc_id"]) for b in batches if b.nbytes < 8 << 20), "doc_id long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes), ("all", lambda _, docs, tables_dir: docs)])
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 3000
    assert spark.conf.get(name) == before
