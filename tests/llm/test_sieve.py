import pytest
from pyspark.sql.functions import col

from rxmirror.llm import sieve
from rxmirror.scratch import written
from tests.helpers import make_df, collect_tuples


def test_splits_rows_by_slot_presence_on_other_side(spark):
    slots = [0, 1, 63, 64, 4095, 4096, 1 << 20, sieve.SLOTS - 2, sieve.SLOTS - 1]
    df, other_df = (
        make_df(spark, "page long", list(zip(values))) for values in (slots, slots[::2])
    )
    present_df, absent_df = sieve.split_by_slot(df, other_df, col("page"))
    assert (collect_tuples(present_df), collect_tuples(absent_df)) == (
        list(zip(slots[::2])),
        list(zip(slots[1::2])),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("slots", [sieve.SLOTS, 4], ids=["roomy", "full"])
def test_prefiltered_join_matches_regular_join(
    spark, at_scale, monkeypatch, how, slots
):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    df = make_df(
        spark, "id long, words string", [(n, "x") for n in [None, 7, *range(100)]]
    )
    small_table = written(
        make_df(spark, "id long, note int", [(7, 1), (50, 2), (999, 3), (None, 4)])
    )
    assert collect_tuples(
        sieve.prefiltered_join(df, small_table, "id", how)
    ) == collect_tuples(df.join(small_table.rows, "id", how))
