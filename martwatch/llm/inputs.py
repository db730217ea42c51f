"""Read corpus tables and sample labelled documents for classifier training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.sources.inputs import get_input_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    # Infer the schema so that embeddings keep their stored precision.
    "embeddings": None,
}
SMALL_FILE_BYTES = 64 << 20


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read `<input_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.load(
        get_input_path(input_dir, table_name), "parquet", CORPUS_SCHEMAS[table_name]
    )


def read_repartitioned(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row processing.

    A single small file is repartitioned, since one task would otherwise process all of it.
    """
    df = read_table(spark, input_dir, table_name)
    size_row = (
        df.select("_metadata.file_size").first() if len(df.inputFiles()) == 1 else None
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if size_row and size_row[0] < SMALL_FILE_BYTES
        else df
    )


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_docs: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a deterministic sample of at most `max_docs` labelled documents.

    `labels_df` must have `doc_id` and `label` columns. Labels other than 0 and 1 are ignored, as are documents with
    conflicting labels. Documents are deduplicated by `doc_id`, and null text is replaced with an empty string.
    """
    sampled_labels_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    texts_df = docs_df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample is small but expensive to process, so repartition it across all cores.
    sample_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return sample_df.repartition(
        docs_df.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
