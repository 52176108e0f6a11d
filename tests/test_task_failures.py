"""Tests that task failures and retries do not affect results."""

from collections import Counter

import pytest
from pyspark import TaskContext

from tallyrail.flows import PAYMENTS
from tallyrail.operators.routing import accepted_payments
from tallyrail.plans.inputs import read_events
from tallyrail.plans.replay import reconcile, replay
from tallyrail.plans.risk import compute_payment_velocity
from tests.awkward import generate_edge_case_tables
from tests.support import as_multiset, run_sql, write_tables


def fail_first_task_attempts(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_once, df.schema)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), **generate_edge_case_tables()
    )


def test_slices_and_subtotals_stay_consistent_across_task_retries(
    spark, tables, no_broadcast
):
    events_df = fail_first_task_attempts(
        read_events(spark, tables, PAYMENTS).repartition(4)
    )
    expected = Counter(run_sql(tables, "payments_velocity").fetchall())
    assert (
        as_multiset(compute_payment_velocity(accepted_payments(events_df))) == expected
    )
