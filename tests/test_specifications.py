"""Tests that each plan matches its SQL specification, if it has one, and handles empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, query_recording, write_recording
from tickspark.plans.catalog import all_plans
from tickspark.plans.specifications import load_specification, specification_names

PLANS = all_plans()
PLANS_WITH_SPECS = sorted(PLANS.keys() & specification_names())
CASES = [
    (name, data) for data in ("awkward", "sample") for name in PLANS_WITH_SPECS
] + [(name, "empty") for name in PLANS]
MAX_CONCURRENT_PLANS = 6


@pytest.fixture(scope="module")
def recordings(awkward_dir, sample_dir, tmp_path_factory):
    return {
        "awkward": awkward_dir,
        "sample": sample_dir,
        "empty": write_recording(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, recordings):
    """Yield a future per selected case. Small plans mostly wait for the scheduler, so they run concurrently."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_plan(name: str, data: str):
        return PLANS[name](spark.newSession(), recordings[data]).toArrow()

    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {
        (case["name"], case["data"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_plan_returns_expected_rows(results, recordings, name, data):
    actual = results[name, data].result()
    if name in PLANS_WITH_SPECS:
        assert_same_rows(
            actual, query_recording(recordings[data], load_specification(name))
        )
        assert actual.num_rows > 0 or data == "empty"
    else:
        assert actual.num_rows == 0
