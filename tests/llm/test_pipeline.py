"""The whole document pipeline, with columns that clash with its own. All texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/documents.parquet")
    names = ["score", "replaced", "fingerprint", "component_id", "_again"]
    for name in names:
        table = table.append_column(name, [[name] * table.num_rows])
    pq.write_table(table, f"{tmp_path}/documents.parquet")
    pq.write_table(pq.read_table(f"{sf0001}/labels.parquet"), f"{tmp_path}/labels.parquet")
    docs, sizes = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        sizes.append(docs.count())
        assert docs.columns == table.column_names
        assert docs.select(*names).distinct().collect() == [tuple(names)]
    assert table.num_rows > sizes[0] >= sizes[1] > sizes[2] == sizes[3] > table.num_rows / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).toPandas()
    assert packed.doc_id.nunique() == sizes[-1]
    assert packed.groupby("sequence_id").length.sum().max() <= 4096
    whole = packed.groupby("doc_id").agg(n=("length", "sum"), all=("doc_tokens", "max"))
    assert np.array_equal(whole.n, whole["all"])


def test_no_documents(spark, sf0001, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").where(F.lit(name == "labels")).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
