import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from martwatch.llm import queries
from martwatch.llm.mixing import Mixture, compute_damped_weights
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import uses_python, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"


def make_corpus(spark, **lengths_by_source):
    docs = [
        (source, "x" * length)
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    return make_df(spark, SCHEMA, [(doc_id, *doc) for doc_id, doc in enumerate(docs)])


def normalize_weights(weights):
    return {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }


def earliest_deadline_first(weights, block_counts):
    """Return the source for each slot, scheduling sequentially until a source is exhausted."""
    shares = normalize_weights(weights)
    scheduled = Counter()
    order = []
    while True:
        released = [
            source
            for source in shares
            if math.floor(scheduled[source] / shares[source]) <= len(order)
        ]
        source = min(
            released,
            key=lambda source: (
                math.ceil((scheduled[source] + 1) / shares[source]),
                source,
            ),
        )
        if scheduled[source] == block_counts[source] or any(
            len(order) * shares[s] >= block_counts[s] for s in shares
        ):
            return order
        scheduled[source] += 1
        order.append(source)


def assert_within_one_block(order, shares):
    scheduled = Counter()
    for num_slots, source in enumerate(order, 1):
        scheduled[source] += 1
        assert all(
            abs(scheduled[source] - share * num_slots) < 1
            for source, share in shares.items()
        )


@pytest.mark.parametrize(
    "weights",
    [{"a": 6, **dict.fromkeys("bcdefg", 1)}, {"a": 137, "b": 61, "c": 3, "d": 2}],
)
def test_schedule_is_earliest_deadline_first_and_within_one_block_of_target(
    spark, weights
):
    block_counts = {source: 400 if source in "ab" else 30 for source in weights}
    docs = make_corpus(
        spark, **{source: [5] * count for source, count in block_counts.items()}
    )
    float_weights = {source: weight / 10 for source, weight in weights.items()}
    schedule = Mixture(docs, float_weights, block_size=1, size=F.lit(1)).schedule()
    slots = collect_rows(
        schedule.orderBy("slot"), "slot", "source", "release", "deadline", "selected"
    )
    assert len(slots) == sum(block_counts.values()) and all(
        release <= slot < deadline for slot, _, release, deadline, _ in slots
    )
    order = earliest_deadline_first(weights, block_counts)
    assert [slot[:2] for slot in slots if slot[-1]] == list(enumerate(order))
    assert_within_one_block(order, normalize_weights(weights))


def test_splits_documents_into_full_blocks_regardless_of_partitioning(spark, capsys):
    rng = random.Random(1)
    docs = make_corpus(
        spark,
        a=[5000, *rng.choices(range(1, 90), k=500)],
        b=rng.choices(range(1, 300), k=60),
    )
    mixture = Mixture(with_conflicting_columns(docs), {"a": 1, "b": 1}, block_size=100)
    assert not uses_python(mixture.schedule(), capsys)
    chunks = collect_rows(
        mixture.schedule(), "slot", "doc_id", "start", "end", "selected"
    )
    size_by_slot = Counter()
    offsets_by_doc = defaultdict(list)
    for slot, doc_id, start, end, _ in sorted(chunks):
        size_by_slot[slot] += end - start
        offsets_by_doc[doc_id] += range(start, end)
    assert offsets_by_doc == {
        doc_id: list(range(len(text)))
        for doc_id, text in collect_rows(docs, "doc_id", "text")
    }
    assert sum(size != 100 for size in size_by_slot.values()) <= 2

    first_slot = {
        doc_id: slot
        for slot, doc_id, start, _, selected in chunks
        if selected and not start
    }
    mixed = collect_rows(mixture.documents(), "doc_id", "offset")
    assert [first_slot[doc_id] for doc_id, _ in mixed] == sorted(
        first_slot.values()
    ) and mixed[0][1] == "offset"
    repartitioned = Mixture(
        docs.repartition(7), {"b": 3, "a": 3}, block_size=100
    ).documents()
    assert collect_rows(repartitioned, "doc_id") == [row[:1] for row in mixed]


def test_small_source_is_exhausted_before_its_next_epoch(spark):
    mixture = Mixture(
        make_corpus(spark, small=[1] * 10, large=[1] * 90),
        {"small": 1, "large": 1},
        1,
        epochs={"small": 3},
    )
    small_ids = [
        doc_id
        for doc_id, source in collect_rows(mixture.documents(), "doc_id", "source")
        if source == "small"
    ]
    epochs = [tuple(small_ids[start : start + 10]) for start in (0, 10, 20)]
    assert (
        mixture.length == 60
        and len(set(epochs)) == 3
        and all(sorted(ids) == list(range(10)) for ids in epochs)
    )


def test_edge_case_rows_are_pooled_or_excluded(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, None, "x"), (3, "new", "x")]
    rows += [(4, "a", ""), (5, "a", None), (6, "off", "x")]
    schedule = Mixture(
        make_df(spark, SCHEMA, rows), {"a": 1, None: 1, "off": 0}, block_size=1
    ).schedule()
    assignments = collect_rows(schedule, "doc_id", "slot", "selected")
    assert_rows_equal(
        [row for row in assignments if row[0] == 1], [(1, 0, True), (1, 2, True)]
    )
    assert_rows_equal(
        [row[1:] for row in assignments if row[0] in (None, 3)], [(1, True), (3, True)]
    )
    assert_rows_equal(
        [row for row in assignments if not row[2]],
        [(doc_id, None, False) for doc_id in (4, 5, 6)],
    )


@pytest.mark.parametrize("weights", [{}, {"a": 1, "absent": 2}])
def test_selects_nothing_when_weights_are_empty_or_source_is_missing(spark, weights):
    assert collect_rows(
        Mixture(make_corpus(spark, a=[1]), weights).schedule(), "selected"
    ) == [(False,)]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="none negative"):
        Mixture(make_corpus(spark), {"a": -1})


def test_damps_only_sources_above_mean_and_pools_tiny_sources(spark):
    docs = make_corpus(spark, large=[40_000], **dict.fromkeys("abcd", [2_500]))
    assert compute_damped_weights(docs) == {"large": 6666, **dict.fromkeys("abcd", 833)}
    assert compute_damped_weights(
        make_corpus(spark, a=[19_998], b=[1], c=[1], d=[0]), exponent=1
    ) == {"a": 9999, None: 1}


@pytest.mark.parametrize(("small", "block_size"), [(190, 10), (30, 10), (30, 8192)])
def test_small_source_is_fully_included_without_truncating_mixture(
    spark, small, block_size
):
    docs = make_corpus(
        spark, a=[1_000] * 500, b=[1_000] * 500, small=[10] * (small // 10)
    )
    mixture = Mixture(docs, compute_damped_weights(docs, exponent=1), block_size)
    doc_counts = Counter(
        source for (source,) in collect_rows(mixture.documents(), "source")
    )
    assert (
        doc_counts["small"] == small // 10
        and min(doc_counts["a"], doc_counts["b"]) >= 499
    )


def test_long_tail_is_fully_included_while_large_sources_stay_damped(spark):
    tail = {f"tail{index}": [1] * (3 + index) for index in range(30)}
    docs = make_corpus(spark, a=[100] * 2_000, b=[100] * 500, **tail)
    doc_counts = Counter(
        source
        for (source,) in collect_rows(
            Mixture(docs, compute_damped_weights(docs), 1).documents(), "source"
        )
    )
    assert all(doc_counts[source] == len(lengths) for source, lengths in tail.items())
    assert doc_counts["a"] == pytest.approx(396, abs=2) and doc_counts[
        "b"
    ] == pytest.approx(198, abs=2)


def test_job_keeps_each_sample_source_within_one_block_of_target(spark, data_root):
    selected = queries.source_mix(spark, f"{data_root}/sf0.01").filter("selected")
    slots = sorted(set(collect_rows(selected, "slot", "source", "target_weight")))
    assert [slot for slot, _, _ in slots] == list(range(len(slots))) and len(
        slots
    ) > 100
    assert_within_one_block(
        [source for _, source, _ in slots],
        {source: weight for _, source, weight in slots},
    )
