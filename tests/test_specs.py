"""Check that every job with an exact SQL specification returns the same rows as its reference query."""

import pytest

from tests.helpers import assert_matches_spec, get_shared_data_dir
from tripmetrics.jobs import JOBS
from tripmetrics.specs import load_all_specs

pytestmark = pytest.mark.parametrize("name", load_all_specs())


def test_matches_spec_on_shared_data(spark, name):
    data_dir = get_shared_data_dir("sf0.01")
    assert_matches_spec(JOBS[name](spark, data_dir), name, data_dir)


def test_matches_spec_on_edge_cases_without_broadcast_joins(
    spark, name, awkward, no_broadcasts, many_tasks
):
    assert_matches_spec(JOBS[name](spark, awkward), name, awkward)


def test_matches_spec_on_empty_datasets(spark, name, empty):
    assert_matches_spec(JOBS[name](spark, empty), name, empty)
