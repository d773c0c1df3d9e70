"""Test each job's output against manually calculated expected rows."""

import pytest

from logmill.catalog import JOBS
from tests.plans.examples import applications, inventory, reading, tasks, texts
from tests.support.homes import write_log_home
from tests.support.results import to_multiset, collect_row_multiset

EXAMPLES = {
    **applications.EXAMPLES,
    **tasks.EXAMPLES,
    **texts.EXAMPLES,
    **inventory.EXAMPLES,
    **reading.EXAMPLES,
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, check):
    def assert_expected_rows(name):
        example = EXAMPLES[name]
        home = write_log_home(tmp_path / name, example.events, **example.folders)
        assert collect_row_multiset(
            JOBS[name](spark, home, **example.arguments)
        ) == to_multiset(example.rows)

    check(assert_expected_rows)
