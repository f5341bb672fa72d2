"""Measure data leakage from user-item pairs that appear in both a holdout and its training set."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, try_divide

from shrinkfit.functions.metrics import rmse
from shrinkfit.models.subsets import fit_subsets
from shrinkfit.operators.current import USER_ITEM_KEY
from shrinkfit.operators.lookup import LookupTable, lookup
from shrinkfit.operators.splits import RatingSets, in_set_sql
from shrinkfit.settings import SHARED_LAMBDA
from shrinkfit.sources.scratch import materialize

TRAINING_SIDES = {"test": "train", "validation": "dev"}
OVERLAPS = ["same_pair", "none", "all"]


def flag_leakage(splits: RatingSets) -> RatingSets:
    """Add ``leaks_test`` and ``leaks_validation``, flagging user-item pairs in both a holdout and its training set."""
    flag_exprs = {
        f"leaks_{holdout}": f"any({in_set_sql(holdout)}) AND any({in_set_sql(train_set)})"
        for holdout, train_set in TRAINING_SIDES.items()
    }
    per_pair = splits.labelled.groupBy(*USER_ITEM_KEY).agg(
        *(expr(sql).alias(name) for name, sql in flag_exprs.items())
    )
    leaked_pairs = LookupTable.store(
        per_pair.where(" OR ".join(flag_exprs)), *USER_ITEM_KEY
    )
    flagged = lookup(
        splits.labelled.select(*USER_ITEM_KEY, "rating", "split"), leaked_pairs
    ).fillna(False, list(flag_exprs))
    return RatingSets(materialize(flagged, "split"))


def leakage_report(splits: RatingSets, lam: float = SHARED_LAMBDA) -> DataFrame:
    """Report ``n``, ``share``, ``rmse`` and ``rmse_purged`` of the item and user model per ``holdout`` and ``overlap``.

    ``overlap`` is 'same_pair', 'none' or 'all'. The purged model excludes training rows whose user-item pair is in the
    holdout, and treats any resulting missing effect as 0. Shares and errors computed over zero rows are null.
    """
    flagged = flag_leakage(splits)
    train_filters = [
        expr(in_set_sql(train_set)) for train_set in TRAINING_SIDES.values()
    ]
    purged_filters = [
        in_train & ~col(f"leaks_{holdout}")
        for holdout, in_train in zip(TRAINING_SIDES, train_filters)
    ]
    # The four models share their lookup tables, so the holdouts are joined to two tables instead of eight.
    models = fit_subsets(flagged.labelled, train_filters + purged_filters, lam)

    def build_holdout_case(values: Iterable[str]) -> str:
        cases = (
            f"WHEN {in_set_sql(holdout)} THEN {value}"
            for holdout, value in zip(TRAINING_SIDES, values)
        )
        return f"CASE {' '.join(cases)} END"

    predictions = [
        models.prediction_sql(subset) for subset in range(2 * len(train_filters))
    ]
    is_leaked_sql = build_holdout_case(f"leaks_{holdout}" for holdout in TRAINING_SIDES)
    scored = models.attach(
        flagged.labelled.where(col("split").isin(*TRAINING_SIDES))
    ).selectExpr(
        "split AS holdout",
        "rating",
        f"{build_holdout_case(predictions[: len(train_filters)])} AS leaky_pred",
        f"{build_holdout_case(predictions[len(train_filters) :])} AS pred",
        f"explode(array(IF({is_leaked_sql}, 'same_pair', 'none'), 'all')) AS overlap",
    )
    metrics = scored.groupBy("holdout", "overlap")
    metrics = metrics.agg(
        count("*").alias("n"), rmse("leaky_pred"), rmse().alias("rmse_purged")
    )
    all_groups = splits.labelled.sparkSession.range(1, numPartitions=1)
    all_groups = all_groups.select(explode(lit(list(TRAINING_SIDES))).alias("holdout"))
    all_groups = all_groups.withColumn("overlap", explode(lit(OVERLAPS)))
    report = all_groups.join(metrics, all_groups.columns, "left").fillna({"n": 0})
    share = try_divide("n", F.max("n").over(Window.partitionBy("holdout")))
    return report.select(
        "holdout", "overlap", "n", share.alias("share"), "rmse", "rmse_purged"
    )
