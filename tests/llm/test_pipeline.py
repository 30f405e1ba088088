"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from fundloom.sources.parquet import literal_table, stage
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, generate_text


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    literal_table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_other_rows(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 5)} {'vrox you vrox' * (n < 20)}") for n in range(80)
    ] + EDGE_CASE_ROWS
    rows += [
        (101, f"{generate_text(50, 5)} more"),
        (102, f"{generate_text(102, 3)} {generate_text(500, 2)}"),
        (103, "Zed: me@example.org"),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n < 20)) for n in range(80)],
        [(1, generate_text(500, 2))],
    )
    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    schema = docs_df.schema
    for name, run_stage in corpus_pipeline.STAGES:
        assert (
            docs_df.schema == schema
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        counts_before = Counter(docs_df.select("doc_id").collect())
        docs_df = stage(run_stage(spark, docs_df, data_dir), f"{data_dir}/{name}")
        dropped_ids.append(
            {
                row.doc_id
                for row in counts_before - Counter(docs_df.select("doc_id").collect())
            }
        )
    assert dropped_ids == [set(range(20)), {101, 9004, 9006}, {102}, set(), set()]
    assert (
        docs_df.filter("doc_id = 103").first().decoded_sha256
        == hashlib.sha256(b"[REDACTED]: [EMAIL]").hexdigest()
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result.isEmpty() and "token_ids" in result.columns
