"""Byte-level BPE: encode text to token ids with character offsets, and decode token ids to bytes and text.

The `tokenizers` library performs the merges. It operates on characters, so each byte is mapped to one printable
character, and decoding inverts that mapping.
"""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from martwatch.llm.batches import sizes_to_offsets, value_sizes, with_computed_columns

# Matches pre-tokens, which are encoded separately: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

ENCODED_SCHEMA = "token_ids array<int>"
OFFSETS_SCHEMA = "token_starts array<int>, token_ends array<int>"
DECODED_SCHEMA = "decoded_bytes binary"

# Larger slices deduplicate more words. Calls stay small because the tokenizer uses hundreds of bytes per input byte.
SLICE_BYTES = 2 << 20
CALL_BYTES = 2 << 10

_IS_WHITE_SPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
# A pre-token always ends where a letter or number is followed by whitespace or by ASCII or CJK punctuation.
_PIECE_START = re.compile(r"(?<=[^\W_])[\s!-/:-@\[-`{-~、。，！？：；]")


def bytes_to_unicode() -> str:
    """Return the byte-to-character table. Visible bytes map to themselves, the rest to code points from U+0100 up."""
    substitutes = map(chr, range(0x100, 0x200))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets, treating nulls as empty."""
    filled = texts.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(
        filled.buffers()[1], np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(filled.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _mark_split_points(data: np.ndarray) -> np.ndarray:
    """Mark the offsets where a space or line feed follows non-whitespace. No pre-token crosses these offsets."""
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    ) & ~_IS_WHITE_SPACE_LAST_BYTE[data[:-1]]
    return split_mask


def _find_inner_split_points(data: np.ndarray, bounds: np.ndarray) -> Iterator[int]:
    """Yield pre-token boundaries that split long unspaced runs (e.g. Chinese, minified code) across tokenizer calls."""
    for i in np.flatnonzero(np.diff(bounds) > CALL_BYTES):
        text = data[bounds[i] : bounds[i + 1]].tobytes().decode()
        byte_offset = bounds[i]
        char_offset = 0
        while match := _PIECE_START.search(text, char_offset + CALL_BYTES):
            byte_offset = byte_offset + len(text[char_offset : match.start()].encode())
            char_offset = match.start()
            yield byte_offset


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def _to_list_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(values, pa.int32())
    )


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary, serialized to executors as the tokenizer's JSON `definition`."""

    definition: str

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "Vocabulary":
        """Load a local file with one base64 token and rank per line. Defaults to DEFAULT_RANKS_FILE in TOKENIZER_DIR.

        In rank-based BPE, the adjacent pair whose concatenation has the lowest rank merges first. Listing every
        two-way split of each token in rank order gives the equivalent merge list for `tokenizers`.
        """
        lines = (
            Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        byte_to_char = bytes_to_unicode()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        if not ranks.keys() >= set(byte_to_char):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes. Unused ids and max id + 1 map to the replacement character."""
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        vocab = self._tokenizer.get_vocab()
        table = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            table[token_id] = token.translate(char_to_byte).encode("latin-1")
        return pa.array(table, pa.binary())

    def _token_bounds(self, ids: np.ndarray) -> np.ndarray:
        return sizes_to_offsets(value_sizes(self._token_bytes)[ids])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks joined at safe split points, then map the ids back to each word by byte offset."""
        data, bounds = _to_utf8_buffer(words)
        split_mask = ~_mark_split_points(data)[bounds] | (
            np.diff(bounds // CALL_BYTES, prepend=0) > 0
        )
        chunks = _to_string_array(data, bounds[split_mask]).to_pylist()
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return _to_list_array(np.searchsorted(self._token_bounds(ids), bounds), ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts are split into words, and each distinct word is encoded once."""
        data, bounds = _to_utf8_buffer(texts)
        split_mask = _mark_split_points(data)
        split_mask[bounds] = True
        split_mask[list(_find_inner_split_points(data, np.flatnonzero(split_mask)))] = (
            True
        )
        words = _to_string_array(data, np.flatnonzero(split_mask)).dictionary_encode()
        ids = (
            self._encode_words(words.dictionary)
            .take(words.indices)
            .flatten()
            .to_numpy()
        )
        return _to_list_array(np.searchsorted(self._token_bounds(ids), bounds), ids)

    def offsets(
        self, texts: pa.Array, token_ids: pa.Array
    ) -> tuple[pa.Array, pa.Array]:
        """Return each token's start and end offsets in code points. Tokens that split a character each include it."""
        data, bounds = _to_utf8_buffer(texts)
        cum_chars = np.zeros(len(data) + 1, np.int32)
        np.cumsum((data & 0xC0) != 0x80, out=cum_chars[1:])
        counts = value_sizes(token_ids)
        token_bounds = self._token_bounds(token_ids.flatten().to_numpy())
        text_starts = np.repeat(cum_chars[bounds[:-1]], counts)
        starts = cum_chars[token_bounds[:-1] + 1] - 1 - text_starts
        ends = cum_chars[token_bounds[1:]] - text_starts
        return _to_list_array(sizes_to_offsets(counts), starts), _to_list_array(
            sizes_to_offsets(counts), ends
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._token_bytes) - 1
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        bounds = pa.array(sizes_to_offsets(value_sizes(token_ids)), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(bounds, tokens), b"")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, offsets: bool = True, decoded: bool = False
) -> DataFrame:
    """Add `token_ids` for each `text`, without truncation or special tokens. A null or empty text has no tokens.

    With `offsets`, add `token_starts` and `token_ends`, each token's code point offsets in the text (end exclusive).
    With `decoded`, add `decoded_bytes`, so the round trip can be checked in the same pass.
    Rows are encoded independently, and duplicates are preserved.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        results = [ids := vocabulary.encode(texts)]
        if offsets:
            results.extend(vocabulary.offsets(texts, ids))
        if decoded:
            results.append(vocabulary.decode(ids))
        return results

    schema = ", ".join(
        compress(
            [ENCODED_SCHEMA, OFFSETS_SCHEMA, DECODED_SCHEMA], [True, offsets, decoded]
        )
    )
    return with_computed_columns(docs, "text", encode_batch, schema, SLICE_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into new `decoded_bytes` and `decoded_text` columns, treating null lists as empty.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. For an incomplete
    character, the bytes are exact and the text contains U+FFFD. Null and unknown ids decode to U+FFFD.
    """

    def decode_batch(token_ids: pa.Array) -> list[pa.Array]:
        data = vocabulary.decode(token_ids)
        return [
            data,
            pa.array(
                [value.decode(errors="replace") for value in data.to_pylist()],
                pa.string(),
            ),
        ]

    return with_computed_columns(
        df, "token_ids", decode_batch, f"{DECODED_SCHEMA}, decoded_text string"
    )
