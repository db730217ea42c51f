"""Ready-to-run jobs that apply the corpus operators to a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.llm.columns import held_out
from martwatch.llm.embeddings import find_near_duplicate_vectors
from martwatch.llm.extraction import extract_main_text
from martwatch.llm.inputs import read_repartitioned, read_table
from martwatch.llm.line_quality import fit_line_model, score_quality
from martwatch.llm.minhash import near_duplicates
from martwatch.llm.mixing import Mixture, compute_damped_weights
from martwatch.llm.personal_data import find_personal_data, fit_span_classifier
from martwatch.llm.personal_kinds import PERSONAL_DATA_KINDS
from martwatch.llm.quality_rules import classify_quality
from martwatch.llm.tokenization import Vocabulary, encode
from martwatch.llm.toxicity import ToxicityModel, score_toxicity
from martwatch.llm.toxicity_training import fit_toxicity

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3
# (number of folds, index of the held-out fold) for each classifier.
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_repartitioned(spark, source, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, source: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, source, "labels")
        .filter(~held_out(*fold))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _prediction_columns(fold: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return [
        "doc_id",
        held_out(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encoded.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
            ),
            "decoded_sha256": F.sha2("decoded_bytes", 256),
        }
    )


def token_round_trip(
    spark: SparkSession, source: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    encoded = with_token_digests(
        encode(_read_texts(spark, source), Vocabulary.from_ranks(ranks), decoded=True)
    )
    chars_covered = F.coalesce(
        F.try_element_at("token_ends", F.lit(-1)), F.lit(0)
    ).cast("bigint")
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        chars_covered.alias("n_chars_covered"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_repartitioned(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the quality of every document with a line-level model trained without the held-out fold's labels."""
    labels = _read_training_labels(spark, source, "quality", QUALITY_FOLD)
    model = fit_line_model(read_table(spark, source, "documents"), labels)
    return score_quality(_read_texts(spark, source), model).select(
        *_prediction_columns(QUALITY_FOLD),
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return the rule-based quality classification and main statistics of every document."""
    return classify_quality(_read_texts(spark, source)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Build a length-based mixing schedule for all documents, downweighting large sources."""
    docs = read_table(spark, source, "documents")
    return Mixture(docs, compute_damped_weights(docs)).schedule()


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicates(_read_texts(spark, source))


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and link count."""
    return find_near_duplicate_vectors(read_table(spark, source, "embeddings"))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans as a string, with per-kind counts and a digest of the base spans."""
    docs = _read_texts(spark, source)
    base_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(count_base_spans(kind.name) for kind in PERSONAL_DATA_KINDS if kind.base),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def train_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the labels outside the held-out fold."""
    return fit_toxicity(
        read_table(spark, source, "documents"),
        _read_training_labels(spark, source, "toxic", TOXICITY_FOLD),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the toxicity of every document."""
    scored = score_toxicity(
        _read_texts(spark, source), train_toxicity_model(spark, source)
    )
    return scored.select(
        *_prediction_columns(TOXICITY_FOLD), F.size("hits").alias("n_hits")
    )
