import re

import pytest

from shrinkfit.operators.lookup import LookupTable, anti_join, lookup, semi_join
from tests.support import assert_rows, create_df, get_executed_plan

FACT_ROWS = (
    [("hot", 1)] * 200
    + [(None, 2)] * 100
    + [("missing", 3)] * 100
    + [("rare", 4), ("", 5)]
)
LOOKUP_TABLE = {"hot": 10, None: 20, "rare": 30, "unused": 40}


def check_lookup(spark):
    table = LookupTable.store(
        create_df(spark, LOOKUP_TABLE.items(), "key STRING, found INT"), "key"
    )
    joined_df = lookup(create_df(spark, FACT_ROWS, "key STRING, own INT"), table)
    assert_rows(
        joined_df, [(key, value, LOOKUP_TABLE.get(key)) for key, value in FACT_ROWS]
    )
    return get_executed_plan(joined_df)


def test_small_table_is_broadcast(spark):
    plan = check_lookup(spark)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_size_estimate_accounts_for_string_length(spark):
    titles_df = spark.range(1_000).selectExpr(
        "id", "repeat('x', 100000) AS title", "1 AS number"
    )
    table = LookupTable.measure(titles_df, "id")
    assert not table.fits_broadcast
    assert table.select("number").fits_broadcast


def test_semi_and_anti_join_are_null_safe_and_keep_duplicates(spark):
    df = create_df(spark, [(1, None), (1, None), (2, "b")], "id INT, title STRING")
    assert anti_join(df, df, "id", "title").isEmpty()
    assert_rows(
        semi_join(df, df.where("id = 1"), "id", "title"), [(1, None), (1, None)]
    )
