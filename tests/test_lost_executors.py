"""Test that results are recomputed identically after all executor state is lost."""

import pytest

from rxmirror.plans import audits, loads, reports
from tests.helpers import assert_same_rows, simulate_executor_loss


@pytest.mark.parametrize(
    "plan",
    [
        audits.out_of_order_arrivals,
        audits.approx_hot_keys,
        loads.promote_daily_backfill,
        reports.registration_lineage,
        reports.near_duplicate_registrations,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, data_root, at_scale, plan):
    result_df = plan(spark, str(data_root / "sf0.001"))
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert expected.num_rows > 0
    assert_same_rows(result_df.toArrow(), expected)
