"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's prediction depends on its own features, those of adjacent lines and, through the chain, the likely labels of
all other lines. The document score is the length-weighted mean probability that its lines are good.
"""

import operator
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.llm.batches import (
    SLICE_SIZE,
    sizes_to_offsets,
    split_by_size,
    value_sizes,
    with_computed_columns,
)
from martwatch.llm.crf import fit_crf, compute_marginals
from martwatch.llm.inputs import sample_labelled_docs

LETTER, CAPITAL, DIGIT, SPACE, PAUSE, STOP, EXCLAMATION, SIGN = CHARACTER_KINDS = range(
    8
)
NUM_LINE_FEATURES = len(CHARACTER_KINDS) + 8
# Four feature groups per line: base, length-scaled, previous line and next line.
NUM_FEATURES = 4 * NUM_LINE_FEATURES

TRAINING_CHAIN_LINES = 32
L2_PENALTY = 0.1
# Lines inherit their document's label, so the label never changes within a training chain. This per-line penalty
# regularizes the transition scores so that label changes remain possible at inference time.
TRANSITION_PENALTY = 0.002


def _classify_character(char: str) -> int:
    for char_class, members in (
        (PAUSE, ",;:'\"()-’“”«»、，"),
        (STOP, ".?…。"),
        (EXCLAMATION, "!"),
    ):
        if char in members:
            return char_class
    if char.isspace() or char.isupper():
        return SPACE if char.isspace() else CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(char)[0], SIGN
    )


# Code points beyond this table (mostly emoji) are clipped to its last entry, which is SIGN.
_CHARACTER_KIND_LOOKUP = np.array(
    [_classify_character(chr(code)) for code in range(1 << 16)], np.uint8
)


def _split_lines(text: str | None) -> list[str]:
    return list(filter(None, map(str.strip, (text or "").split("\n"))))


def _extract_word_features(
    documents: list[list[str]],
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield each line's total, distinct and consecutively repeated word counts, and whether it repeats an earlier line."""
    for lines in documents:
        seen_lines = set()
        for line in lines:
            words = line.split()
            yield len(words), len(set(words)), sum(
                map(operator.eq, words, words[1:])
            ), line in seen_lines
            seen_lines.add(line)


def extract_line_features(
    texts: list[str | None],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each non-blank line, and the number of non-blank lines per text."""
    documents = list(map(_split_lines, texts))
    lines = [line for document in documents for line in document]
    line_counts, line_lengths = (
        np.fromiter(map(len, items), np.int64) for items in (documents, lines)
    )
    char_classes = _CHARACTER_KIND_LOOKUP.take(
        np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32), mode="clip"
    )
    line_offsets = sizes_to_offsets(line_lengths)
    word_counts, distinct_counts, repeat_counts, is_duplicate = (
        np.array(list(_extract_word_features(documents)), float).reshape(-1, 4).T
    )
    class_counts = np.array(
        [
            np.add.reduceat(
                char_classes == char_class, line_offsets[:-1], dtype=np.int32
            )
            for char_class in CHARACTER_KINDS
        ]
    )
    log_lengths = np.log1p(line_lengths) / 5
    base_features = np.column_stack(
        [
            *np.sqrt(class_counts / line_lengths),
            char_classes[line_offsets[:-1]] == CAPITAL,
            char_classes[line_offsets[1:] - 1] == STOP,
            np.log(line_lengths / word_counts).clip(max=4) / 2,
            1 - distinct_counts / word_counts,
            repeat_counts / word_counts,
            is_duplicate,
            log_lengths.clip(max=2),
            np.ones(len(lines)),
        ]
    ).astype(np.float32)
    scaled_features = base_features * base_features[:, -2:-1]
    prev_features = np.roll(scaled_features, 1, axis=0)
    next_features = np.roll(scaled_features, -1, axis=0)
    doc_offsets = sizes_to_offsets(line_counts[line_counts > 0])
    prev_features[doc_offsets[:-1]] = next_features[doc_offsets[1:] - 1] = 0
    return (
        np.hstack(
            [base_features, scaled_features, prev_features / 4, next_features / 4]
        ),
        line_lengths,
        line_counts,
    )


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature weights for the "good" label and transition scores between labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's quality score and the probability that each of its lines is good."""
        features, line_lengths, line_counts = extract_line_features(texts.to_pylist())
        line_probs = compute_marginals(
            np.einsum("lf,f->l", features, self.weights),
            line_counts[line_counts > 0],
            self.transitions,
        )
        doc_indices = np.repeat(np.arange(len(texts)), line_counts)
        scores = np.bincount(
            doc_indices, line_probs * line_lengths, len(texts)
        ) / np.bincount(doc_indices, line_lengths, len(texts)).clip(min=1)
        return [
            pa.array(scores),
            pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(line_counts), pa.int32()), line_probs
            ),
        ]


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split labelled documents into chains of at most TRAINING_CHAIN_LINES lines, with features serialized as bytes."""
    for batch in batches:
        for slice_spec in split_by_size(value_sizes(batch["text"]), SLICE_SIZE):
            chunk = batch.slice(*slice_spec)
            features, _, line_counts = extract_line_features(chunk["text"].to_pylist())
            chains = [
                (
                    doc_idx,
                    start,
                    doc_features[start : start + TRAINING_CHAIN_LINES].tobytes(),
                )
                for doc_idx, doc_features in enumerate(
                    np.split(features, np.cumsum(line_counts)[:-1])
                )
                for start in range(0, len(doc_features), TRAINING_CHAIN_LINES)
            ]
            if chains:
                doc_indices, starts, feature_bytes = map(pa.array, zip(*chains))
                label_batch = chunk.select(["doc_id", "label"]).take(doc_indices)
                yield label_batch.append_column("first_line", starts).append_column(
                    "features", feature_bytes
                )


def fit_line_model(
    docs_df: DataFrame, labels_df: DataFrame, max_docs: int = 4_000
) -> LineModel:
    """Fit the CRF on documents whose `label` in `labels_df` is 1 (good) or 0 (bad). Lines inherit the document label.

    Training samples at most `max_docs` documents, then at most `max_docs` chains of up to TRAINING_CHAIN_LINES lines
    from them. With no labels, the model assigns every line a probability of 0.5.
    """
    chains = (
        sample_labelled_docs(docs_df, labels_df, max_docs)
        .mapInArrow(
            _build_training_chains,
            "doc_id bigint, label int, first_line bigint, features binary",
        )
        .orderBy(F.xxhash64("first_line", "doc_id"), "doc_id", "first_line")
        .take(max_docs)
    )
    features = np.frombuffer(
        b"".join(chain.features for chain in chains), np.float32
    ).reshape(-1, NUM_FEATURES)
    chain_lengths = np.array(
        [len(chain.features) // (4 * NUM_FEATURES) for chain in chains], np.int64
    )
    line_labels = np.repeat(
        np.array([chain.label for chain in chains], np.int64), chain_lengths
    )
    transition_penalty = L2_PENALTY + TRANSITION_PENALTY * len(features)
    return LineModel(
        *fit_crf(
            features.astype(float),
            line_labels,
            chain_lengths,
            L2_PENALTY,
            transition_penalty,
        )
    )


def score_quality(docs_df: DataFrame, model: LineModel) -> DataFrame:
    """Add a document-level `score` from 0 to 1 and `line_scores` for the non-blank lines of `text`.

    Null or blank text scores 0. Each row, including duplicates, is scored independently from its text.
    """
    return with_computed_columns(
        docs_df, "text", model.score, "score double, line_scores array<double>"
    )
