"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables. All
stages except the last preserve the input columns. Empty input produces empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.llm.inputs import read_repartitioned
from martwatch.llm.minhash import drop_near_duplicates
from martwatch.llm.mixing import Mixture, compute_damped_weights
from martwatch.llm.personal_data import fit_span_classifier, redact
from martwatch.llm.queries import THRESHOLD, train_toxicity_model, with_token_digests
from martwatch.llm.tokenization import Vocabulary, encode
from martwatch.llm.toxicity import drop_toxic
from martwatch.session import build_session
from martwatch.sources.workspace import generate_temp_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document in each near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with its entity type and recompute `n_chars`. No rows are dropped."""
    return redact(docs, fit_span_classifier(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downweighting the large ones. Excess documents and null or empty texts are dropped."""
    return Mixture(docs, compute_damped_weights(docs)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, token digests and a round-trip check flag. Null text is treated as empty."""
    encoded_df = with_token_digests(
        encode(docs, Vocabulary.from_ranks(), offsets=False, decoded=True)
    )
    round_trip_ok = F.col("decoded_bytes") == F.coalesce("text", F.lit("")).cast(
        "binary"
    )
    return encoded_df.withColumn("round_trip_ok", round_trip_ok).drop(
        "text", "decoded_bytes"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet to `<output_dir>/<stage>` and read back, so losing an executor only
    reruns its own tasks. `output_dir` must be a new directory and defaults to one under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or generate_temp_path(spark, "corpus")
    docs = read_repartitioned(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the tokens of a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.target)
