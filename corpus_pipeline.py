"""Convert raw documents to training token ids: drop toxic, duplicate and contaminated documents, redact PII, tokenise.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage takes the session, the previous stage's output, and the corpus directory. Its result is written to the
shared directory and read back, so losing an executor only triggers recomputation within the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm import decontamination, jaccard_join, pii, queries, toxicity
from fundloom.llm.corpus import materialize, read_table, workspace
from fundloom.session import build_session
from fundloom.sources.parquet import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the corpus labels. Without labels, nothing is dropped."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents without words are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Documents without words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII in all documents. ``n_chars`` is set to the new length, or left unchanged for null text."""
    redacted_df = pii.redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids (none for null text), with digests to verify the decoding round trip."""
    return queries.round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", sanitise),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Only the final stage's output is kept in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_transform) = STAGES
    with workspace(spark, "pipeline") as staging_dir:
        for name, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir), f"{staging_dir}/{name}")
        return materialize(final_transform(spark, docs, sf_dir), final_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into token ids for training."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
