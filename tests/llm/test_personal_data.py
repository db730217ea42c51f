"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from martwatch.llm import queries
from martwatch.llm.personal_data import (
    LABELER_PRIOR_ACCURACIES,
    find_personal_data,
    fit_span_classifier,
    redact,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, prose, uses_python, with_conflicting_columns


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


BASE_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_KINDS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_span_classifier(documents(spark, []))


def test_base_spans_match_reference_regexes(spark, untrained, capsys):
    rng = random.Random(1)
    fragments = [
        *"ab_@@..--++  ()é🦜\n0159",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)),
    ]
    texts.append(" é ".join(texts[2:]))
    spans_df = find_personal_data(
        with_conflicting_columns(documents(spark, texts)), untrained
    )
    assert not uses_python(spans_df, capsys)
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["base"]]
        for (spans,) in collect_rows(spans_df, "spans")
    ]
    assert actual == list(map(base_spans, texts))


def test_redacts_labeler_spans_and_preserves_lookalikes(spark, untrained):
    expected_redactions = {
        "🦜 Write to jo@example.org, é, or call 020 7946 0000.": "🦜 Write to [EMAIL], é, or call [LOCAL_PHONE].",
        "Contact Mary Jane Velgon or Dr. Hirwy today": "Contact [NAME] or Dr. [NAME] today",
        "Dear Kenido Furavel, I live at 12 Elm Street.": "Dear [NAME], I live at [ADDRESS].",
        'token = "0a1b2c3d4e5f6a7b" and password=hunter2hunter2': 'token = "[SECRET]" and password=[SECRET]',
        "jo [at] example [dot] org has 219-09-9999": "[SPELLED_EMAIL] has [NATIONAL_ID]",
        "Pay to GB82 WEST 1234 5698 7654 32 or card 4111 1111 1111 1112": "Pay to [IBAN] or card [ACCOUNT]",
        "+1 (212) 555-0100 from 10.0.0.1": "[PHONE] from [IP]",
        "x 4111111111111111@example.org y": "x [EMAIL] y",
    }
    unchanged = [
        "Released under the Apache License in New York.",
        "order 9000123412341235, commit 0a1b2c3d4e5f6a7b, years 2019 2020 2021 2023",
        "part 000-12-3456 of 999.1.1.1 at the John Hopkins",
        prose(random.Random(1), 50),
        "",
        None,
        None,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*expected_redactions, *unchanged])
    )
    for classifier in (untrained, fit_span_classifier(docs_df)):
        result_df = redact(docs_df, classifier)
        assert result_df.columns == docs_df.columns
        assert [text for (text,) in collect_rows(result_df, "text")] == [
            *expected_redactions.values(),
            *unchanged,
        ]


def test_conflicting_labeler_gets_lower_estimated_accuracy(spark):
    texts = ["card 4111111111111111 kg"] * 300 + ["isbn 9780000000001x"] * 300
    accuracies = dict(
        zip(
            LABELER_PRIOR_ACCURACIES,
            fit_span_classifier(documents(spark, texts)).labelers.on_positives,
        )
    )
    assert (
        accuracies["after"]
        < 0.5
        < LABELER_PRIOR_ACCURACIES["form"]
        < accuracies["form"]
    )


def test_classifier_resolves_conflicting_votes_using_learned_span_shapes(spark):
    long_hex, short_hex = "0a1b2c3d" * 4, "0a1b2c3d"
    classifier = fit_span_classifier(
        documents(spark, [f"token {long_hex}", f"commit {short_hex}"] * 200)
    )
    ambiguous_df = documents(spark, [f"key {long_hex} bytes", f"key {short_hex} bytes"])
    assert collect_rows(redact(ambiguous_df, classifier), "text") == [
        ("key [SECRET] bytes",),
        (f"key {short_hex} bytes",),
    ]


def test_long_runs_do_not_cause_stack_overflow_or_quadratic_time(spark, untrained):
    runs = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000,
        "Aa " * 100_000,
        "Aa" * 100_000,
        "a-" * 100_000 + ")",
    ]
    texts = [f"{run}; jo@example.org" for run in runs] + ["a@b" + ".c" * 100_000]
    result = collect_rows(redact(documents(spark, texts), untrained), "text")
    assert result == [*((f"{run}; [EMAIL]",) for run in runs), ("[EMAIL]",)]


def test_job_counts_and_hashes_base_spans(spark, data_root):
    actual = queries.personal_data_spans(spark, f"{data_root}/sf0.01").toArrow()
    expected = []
    spans_by_doc_id = dict(collect_rows(actual, "doc_id", "spans"))
    for doc_id, text in collect_rows(
        pq.read_table(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    ):
        serialized_spans = [":".join(map(str, span)) for span in base_spans(text)]
        counts = (
            sum(span.startswith(kind) for span in serialized_spans)
            for kind in BASE_KINDS
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
            )
        )
        assert set(serialized_spans) <= set(spans_by_doc_id[doc_id].split(","))
    assert_rows_equal(collect_rows(actual.drop_columns("spans")), expected)
