"""End-to-end study pipeline, from the archive's raw text files to the comparison of the six methods.

Output directory layout::

    ratings/, movies/    the typed tables and their quarantined lines
    sets/                the joined table, partitioned into train, test and validation
    tuning_curves/       the three tuning curves, keyed by step
    trials/              every grid point of the six methods, with the selected ones flagged
    model/               the tuned item, user and genre model, for ``jobs.scoring``
    report/<name>/       the tables written by ``save_report``
    results/             the method comparison

Read the curves, the trials and the report tables with ``shrinkfit.sources.saved.load_table``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shrinkfit import settings
from shrinkfit.jobs import prepare
from shrinkfit.jobs.publish import save_comparison
from shrinkfit.jobs.results import ResultsTable
from shrinkfit.operators import profiles, report
from shrinkfit.operators.splits import RatingSets
from shrinkfit.session import run_in_parallel
from shrinkfit.sources.saved import save_table


def run_study(
    spark: SparkSession,
    ratings_source: str,
    movies_source: str,
    output_dir: str,
    resume: bool = True,
) -> DataFrame:
    """Run the study and return the saved comparison: ``step, method, lam, n, rmse``.

    If ``output_dir`` already contains complete splits, the run resumes from them without reading
    the source files. Pass ``resume=False`` if the source files have changed.
    """
    saved_sets = prepare.find_sets(spark, output_dir) if resume else None
    return run_analysis(
        saved_sets
        or prepare.prepare_archive(spark, ratings_source, movies_source, output_dir),
        output_dir,
    )


def run_analysis(sets: RatingSets, output_dir: str) -> DataFrame:
    """Run the method comparison and the report on the saved splits, and return the comparison."""
    spark = sets.labelled.sparkSession
    run_in_parallel(
        spark,
        partial(save_comparison, sets, output_dir),
        partial(save_report, sets, output_dir),
    )
    return ResultsTable(spark, output_dir).load()


def save_report(sets: RatingSets, output_dir: str) -> None:
    """Save the source tables for the report's charts and figures."""
    totals = report.SetTotals(sets)
    movies = sets.catalogue()
    dev_items = totals.per("item_id", "dev")
    dev_users = totals.per("user_id", "dev")
    main_genres = profiles.main_genre_profile(dev_items, movies)
    table_builders = {
        "set_sizes": lambda: report.describe_sets(totals),
        "sparsity": lambda: report.compute_sparsity(totals, movies),
        "distributions": lambda: report.compute_distributions(
            totals.per("item_id", "full"), totals.per("user_id", "full")
        ),
        "dev_item_effects": lambda: report.deviation_histogram(
            dev_items, settings.COARSE_BINS
        ),
        "dev_user_means": lambda: report.mean_histogram(dev_users),
        "dev_user_activity": lambda: report.activity_histogram(
            dev_users, settings.FINE_BINS
        ),
        "top_items": lambda: report.top_items(dev_items, movies),
        "genre_combinations": lambda: profiles.category_profile(
            dev_items, movies, "genres"
        ),
        "main_genres": lambda: main_genres,
        "genre_trends": lambda: report.genre_trends(main_genres),
    }

    def build_and_save(name: str) -> None:
        save_table(table_builders[name](), f"{output_dir}/report/{name}")

    run_in_parallel(
        movies.sparkSession, *(partial(build_and_save, name) for name in table_builders)
    )
