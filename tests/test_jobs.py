"""Test each job on sample data against its SQL definition or another independent reference, and on empty input."""

import re
import struct
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from martwatch.definitions import definition
from martwatch.jobs import JOBS
from martwatch.sources.schemas import INPUT_SCHEMAS
from tests.building import make_arrow_table
from tests.comparing import assert_rows_equal, run_reference_query, collect_rows


def populate_input_folder(tables, sample_dir, input_dir):
    """Symlink only the given sample tables into `input_dir` and return its path."""
    for table in tables:
        (input_dir / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


def run_selected_jobs(request, spark, get_input_dir):
    """Return a future for each job whose test uses the fixture. Small jobs mostly wait, so they run concurrently."""

    def run_job(job, input_dir):
        return job(spark, input_dir).toArrow()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        job_names = [test.callspec.params["name"] for test in tests]
        return {
            name: pool.submit(run_job, JOBS[name], get_input_dir(name))
            for name in job_names
        }


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("no_input")
    for name in INPUT_SCHEMAS:
        pq.write_table(make_arrow_table(name, []), input_dir / f"{name}.parquet")
    return run_selected_jobs(request, spark, lambda name: str(input_dir))


def murmur3(text, seed):
    """Compute Spark's 32-bit Murmur3 hash, which treats each byte after the last full block as its own block."""
    mask, data = 0xFFFFFFFF, text.encode()

    def rotate_left(value, bits):
        return ((value & mask) << bits | (value & mask) >> (32 - bits)) & mask

    state = seed
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        )
    state = (state ^ len(data)) & mask
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return state - (state >> 31 << 32)


def test_surrogate_key_audit_matches_reference_murmur3(spark, sample, tmp_path):
    surrogate_keys = {}
    for table in ("customers", "products", "orders", "order_items"):
        entity = table.removesuffix("s")
        for row in pq.read_table(f"{sample}/src_{table}.parquet").to_pylist():
            updated_at = row["updated_at"] if "extract_date" in row else None
            version = (
                f"{updated_at:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".")
                if updated_at
                else ""
            )
            id_hash = murmur3(row[f"{entity}_id"], 42)
            surrogate_keys[f"src_{table}", row[f"{entity}_id"], version] = abs(
                murmur3(version, id_hash) if version else id_hash
            )
    key_counts = Counter(
        (natural_key[0], key) for natural_key, key in surrogate_keys.items()
    )
    expected = [
        (*natural_key, key, key_counts[natural_key[0], key])
        for natural_key, key in surrogate_keys.items()
    ]
    input_dir = populate_input_folder(
        {table for table, _, _ in surrogate_keys}, sample, tmp_path
    )
    assert_rows_equal(
        collect_rows(JOBS["surrogate_key_audit"](spark, input_dir)), expected
    )


def test_daily_activity_estimates_are_within_five_percent(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    approx_rows = sorted(
        collect_rows(JOBS["daily_run_activity_approx"](spark, input_dir))
    )
    exact_rows = sorted(
        collect_rows(run_reference_query("daily_run_activity", input_dir))
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    durations = defaultdict(list)
    for environment, seconds in collect_rows(
        run_reference_query("execution_history", input_dir),
        "environment",
        "duration_seconds",
    ):
        if seconds is not None:
            durations[environment].append(seconds)
    approx_rows = collect_rows(
        JOBS["execution_duration_quantiles_approx"](spark, input_dir)
    )
    assert {row[:2] for row in approx_rows} == {
        (name, len(values)) for name, values in durations.items()
    }
    for environment, count, *quantiles in approx_rows:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted(durations[environment]), 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )
