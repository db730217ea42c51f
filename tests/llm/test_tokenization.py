import base64
import hashlib
import os
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from martwatch.llm import queries, tokenization
from martwatch.llm.tokenization import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, with_conflicting_columns

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "'s",
    "'",
    "a",
    "the",
    "à",
    "é",
    "7",
    ".",
    "語",
    "🦜",
    "\0",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks()


@pytest.fixture(scope="module")
def other_library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, other_library, texts):
    ids = vocabulary.encode(pa.array(["left out", *texts]).slice(1))
    assert ids.to_pylist() == list(map(other_library.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "。", "_", "'re", "'l", "½", "\r"]),
        min_size=20,
    ).map("".join)
)
def test_chunking_at_every_split_point_preserves_tokens(
    vocabulary, other_library, text
):
    with patch.object(tokenization, "CALL_BYTES", 1):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            other_library.encode_ordinary(text)
        ]


@pytest.mark.parametrize("phrase", ["港口重新开放，第{}条船出海。", "f(x[{}]);"])
def test_long_text_without_spaces_is_tokenized_in_small_chunks(
    vocabulary, other_library, phrase
):
    text = "".join(map(phrase.format, range(20_000)))
    with patch.object(
        vocabulary, "_tokenizer", Mock(wraps=vocabulary._tokenizer)
    ) as tokenizer_spy:
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            other_library.encode_ordinary(text)
        ]
    assert (
        max(len(call.args[0][0]) for call in tokenizer_spy.encode_batch_fast.mock_calls)
        < 2 * tokenization.CALL_BYTES
    )


def test_token_offsets_cover_all_overlapping_characters(
    spark, vocabulary, other_library
):
    texts = ["Größe: 🦜 語", "", "it's  fine\n"]
    encoded_rows = collect_rows(
        encode(documents(spark, texts), vocabulary),
        "text",
        "token_ids",
        "token_starts",
        "token_ends",
    )
    for text, ids, starts, ends in encoded_rows:
        byte_to_char = [
            index for index, character in enumerate(text) for _ in character.encode()
        ]
        byte_offsets = accumulate(
            map(len, other_library.decode_tokens_bytes(ids)), initial=0
        )
        assert list(zip(starts, ends)) == [
            (byte_to_char[start], byte_to_char[end - 1] + 1)
            for start, end in pairwise(byte_offsets)
        ]
    assert encoded_rows[0][3].count(8) > 1


def test_multi_token_character_requires_all_tokens_to_decode(
    spark, vocabulary, other_library
):
    ids = other_library.encode_ordinary("a🦜")
    id_sequences = [ids, ids[:-1], None, [], [ids[0], None, -1, 10**6]]
    decoded_df = decode(
        make_df(spark, "token_ids array<int>", zip(id_sequences)), vocabulary
    )
    assert collect_rows(decoded_df, "decoded_text") == [
        ("a🦜",),
        ("a�",),
        ("",),
        ("",),
        ("a" + 3 * "�",),
    ]
    assert collect_rows(decoded_df, "decoded_bytes")[1] == (
        other_library.decode_bytes(ids[:-1]),
    )


def test_encodes_edge_case_rows_in_full_and_preserves_columns(
    spark, vocabulary, other_library, monkeypatch
):
    monkeypatch.setattr(tokenization, "SLICE_BYTES", 10)
    texts = [
        None,
        "",
        "twice",
        "twice",
        "<|endoftext|>",
        "x" * 20_000,
        "many words, " * 100_000,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "'stale' AS Token_Ids"
    )
    encoded_df = encode(docs_df, vocabulary, offsets=False, decoded=True)
    assert encoded_df.columns == [*docs_df.columns[:-1], "token_ids", "decoded_bytes"]
    expected = [
        (other_library.encode_ordinary(text or ""), (text or "").encode(), "a.b")
        for text in texts
    ]
    assert collect_rows(encoded_df, "token_ids", "decoded_bytes", "a.b") == expected
    assert encode(docs_df.limit(0), vocabulary).count() == 0


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # The input is deliberately invalid UTF-8.
    encoded_df = encode(
        spark.sql("SELECT string(X'61FF62') AS text"), vocabulary, decoded=True
    )
    assert collect_rows(encoded_df, "decoded_bytes") == [("a�b".encode(),)]


def test_rejects_ranks_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks(f"{tmp_path}/ranks")


def test_job_hashes_token_ids_and_decoded_bytes(spark, data_root, other_library):
    def build_expected_row(doc):
        ids = other_library.encode_ordinary(doc["text"])
        hashes = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *hashes, len(doc["text"])

    docs = pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pylist()
    assert_rows_equal(
        collect_rows(queries.token_round_trip(spark, f"{data_root}/sf0.001")),
        map(build_expected_row, docs),
    )
