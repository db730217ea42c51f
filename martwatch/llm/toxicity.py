"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Quoted, reported or negated terms are downweighted, and terms directed at the reader are upweighted. A logistic model
scores each text from its total hit weight, its hit density and the maximum hit weight in any one passage.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.llm.batches import with_computed_columns
from martwatch.llm.columns import pack_passthrough_columns
from martwatch.llm.fitting import sigmoid
from martwatch.llm.lexicon import (
    SPLIT_WORD,
    SPLIT_WORD_PREFILTER,
    STEM_WILDCARD,
    WORD,
    Match,
    Matcher,
    normalize,
    deobfuscate,
)

# Common English insults that seed the lexicon. Other terms and languages are learned from labels.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron pathetic scum stupid worthless".split()
)
# Untrained defaults: the bias, then the coefficients of total hit weight, hit density and maximum passage weight.
DEFAULT_WEIGHTS = (-4.0, 1.5, 2.5, 0.5)
EDIT_DISCOUNT = 0.7
PASSAGE_CHARS = 400

WINDOW_CHARS = 120
# Hit weight multiplier for each context type.
CONTEXT_FACTORS = {
    "quoted": 0.1,
    "reported": 0.25,
    "denied": 0.25,
    "aimed": 1.5,
    "plain": 1.0,
}
_OPEN_QUOTE = re.compile(
    r"""(?:(?<![^\s(\[:])["'](?!\s)|[“„«‘])(?:[^"'“”«»’\n]|\b['’]\b)*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^\n]*?(?:(?<!\s)["'’](?!\w)|[”“»])""")
_QUOTED_LINE = re.compile(r"(?:^|\n) *>[^\n]*\Z")
# Cue words that set the context when they appear up to three words before a term in the same clause.
# Each list has English words first, then German, French and Spanish.
CONTEXT_WORDS = {
    "reported": "called calling calls insult said says slur term word wrote nannte sagte wort mot traité llamó palabra",
    "denied": "aren't isn't never no not wasn't kein keine nie jamais pas nunca",
    "aimed": "u ur you you're your yourself bist dich toi tu eres tú",
}
_CONTEXT_PATTERNS = {
    name: re.compile(
        rf"\b(?:{words.replace(' ', '|')})(?: +[\w']+){{0,2}} +\Z", re.IGNORECASE
    )
    for name, words in CONTEXT_WORDS.items()
}

HITS_SCHEMA = "array<struct<start: int, end: int, term: string, edits: int, context: string, weight: double>>"
_HITS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": "int32",
            "end": "int32",
            "term": "str",
            "edits": "int32",
            "context": "str",
            "weight": "double",
        }
    )
)
SLICE_BYTES = 4 << 20


def classify_context(text: str, start: int, end: int) -> str:
    """Classify the text window around a span as one of the CONTEXT_FACTORS keys."""
    before = text[max(start - WINDOW_CHARS, 0) : start]
    after = text[end : end + WINDOW_CHARS]
    if _QUOTED_LINE.search(before) or (
        _CLOSE_QUOTE.match(after) and _OPEN_QUOTE.search(before)
    ):
        return "quoted"
    return next(
        (name for name, pattern in _CONTEXT_PATTERNS.items() if pattern.search(before)),
        "plain",
    )


def _max_passage_weight(hits: list[tuple]) -> float:
    """Return the maximum total weight of hits starting in a PASSAGE_CHARS sliding window, regardless of text length."""
    max_weight, window_weight, left = 0.0, 0.0, 0
    for start, *_, hit_weight in hits:
        while hits[left][0] <= start - PASSAGE_CHARS:
            window_weight = window_weight - hits[left][-1]
            left = left + 1
        window_weight += hit_weight
        max_weight = max(max_weight, window_weight)
    return max_weight


@dataclass
class ToxicityModel:
    """A lexicon of terms weighted from 0 to 1, an allowlist of similar but harmless words, and logistic weights."""

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, ...] = DEFAULT_WEIGHTS

    @cached_property
    def _matcher(self) -> Matcher:
        return Matcher(self.terms)

    def match(self, word: str) -> Match | None:
        """Return the lexicon match for a word, or None."""
        normalized = normalize(word)
        if normalized in self.harmless:
            return None
        return self._matcher.match(normalized) or (
            None if word.isascii() else self._match_masked(word)
        )

    def _match_masked(self, word: str) -> Match | None:
        """Match a deobfuscated word exactly against non-stem terms, counting the deobfuscation as one edit."""
        match = self._matcher.match(deobfuscate(word))
        return (
            Match(1, match.term)
            if match and not (match.edits or match.term.endswith(STEM_WILDCARD))
            else None
        )

    def _broken_terms(self, text: str) -> Iterator[tuple[int, int, Match]]:
        for word in SPLIT_WORD.finditer(text):
            # Also try skipping the first letter, which may be a one-letter word before the spaced-out term.
            for start in (
                (word.start(), word.start() + 2)
                if word[0][1] == " "
                else (word.start(),)
            ):
                if match := self._match_masked(text[start : word.end()]):
                    yield start, word.end(), match

    def _hits(
        self, text: str, matches: Mapping[str, Match], may_have_split_words: bool
    ) -> Iterator[tuple]:
        """Yield hits in text order, skipping any contained in a longer hit."""
        words = WORD.finditer(text) if matches else ()
        candidates = [
            (*word.span(), matches[word[0]]) for word in words if word[0] in matches
        ]
        candidates.extend(self._broken_terms(text) if may_have_split_words else ())
        max_end = 0
        for start, end, match in sorted(candidates, key=lambda hit: (hit[0], -hit[1])):
            if end > max_end:
                max_end = end
                context = classify_context(text, start, end)
                weight = (
                    self.terms[match.term]
                    * EDIT_DISCOUNT**match.edits
                    * CONTEXT_FACTORS[context]
                )
                yield start, end, match.term, match.edits, context, weight

    def examine(self, texts: pa.Array) -> tuple[list[list[tuple]], np.ndarray]:
        """Return the hits and feature vector of each text. Each distinct word is looked up once."""
        texts = texts.fill_null("")
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        matches = {}
        token_has_match = np.zeros(len(encoded.dictionary), bool)
        for token_index, token in enumerate(encoded.dictionary.to_pylist()):
            for word in (token,) if token.isalpha() else WORD.findall(token):
                if match := self.match(word):
                    matches[word], token_has_match[token_index] = match, True
        has_match = np.zeros(len(texts), bool)
        has_match[
            tokens.value_parent_indices().to_numpy()[
                token_has_match[encoded.indices.to_numpy()]
            ]
        ] = True
        may_have_split_words = pc.match_substring_regex(
            texts, SPLIT_WORD_PREFILTER
        ).to_numpy(zero_copy_only=False)
        hits = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(has_match | may_have_split_words):
            hits[row].extend(
                self._hits(
                    texts[row].as_py(),
                    matches if has_match[row] else {},
                    may_have_split_words[row],
                )
            )
        total_weight = np.array(
            [sum(hit[-1] for hit in text_hits) for text_hits in hits]
        )
        # Hit weight per 100 words, smoothed for very short texts.
        density = 100 * total_weight / (tokens.value_lengths().to_numpy() + 20)
        max_passage_weight = np.array(list(map(_max_passage_weight, hits)))
        return hits, np.column_stack(
            [
                np.ones(len(texts)),
                *np.log1p([total_weight, density, max_passage_weight]),
            ]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full `text`, and its `hits` with code point offsets.

    A null or empty text has no hits and gets the same low score as any other text without hits. Rows are scored
    independently on their text, and duplicates are preserved.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        hits, features = model.examine(texts)
        return [
            pa.array(sigmoid(features @ model.weights)),
            pa.array(hits, _HITS_ARROW_TYPE),
        ]

    return with_computed_columns(
        docs, "text", score_batch, f"score double, hits {HITS_SCHEMA}", SLICE_BYTES
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", pack_passthrough_columns(docs)), model)
    return scored.filter(F.col("score") < threshold).select("row.*")
