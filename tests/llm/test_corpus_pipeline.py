"""The stages over documents with odd rows and columns whose names the operators use themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from sensorwatch.sources.tables import read_table


def test_stages_keep_columns_and_drop_copies(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    copies = docs.where("doc_id % 3 = 0").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    odd = spark.createDataFrame([(None, None, None, None, None), (2_000_000, "", "en", None, 0)], docs.schema)
    extra = {c: F.lit("x") for c in ("gone", "id", "key", "row", "size", "copies", "component_id", "kept")}
    rows = docs.unionByName(copies).unionByName(odd).withColumns(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, rows, sf0001)
        assert found.columns == rows.columns, name
        rows = spark.createDataFrame(found.collect(), rows.schema)
    ids = {r.doc_id for r in rows.collect()}
    assert ids and max(ids) < 1_000_000
    encoded = corpus_pipeline.STAGES[-1][1](spark, rows, sf0001).collect()
    assert len(encoded) == rows.count() and all(r.restored for r in encoded)


def test_empty_documents(spark, sf0001):
    rows = read_table(spark, sf0001, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows, sf0001).collect() == [], name
