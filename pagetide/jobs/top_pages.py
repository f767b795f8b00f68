"""Main batch job: compute the top pages of every hour, day, month and year from count files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.periods import Granularity
from pagetide.jobs.features import write_top_features
from pagetide.jobs.running_totals import REJECTS
from pagetide.operators.ranking import TOP_RANKS, top_hourly_pages, top_pages
from pagetide.operators.rollups import (
    aggregate_lines_with_rejects,
    select_rejects,
    select_totals,
    roll_up,
)
from pagetide.operators.terms import title_corpus
from pagetide.runtime import run_concurrently, staging_area
from pagetide.sources.count_files import read_count_files
from pagetide.sources.csv_files import write_top_list
from pagetide.sources.store import TableStore


def publish_top_pages(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rank_limit: int = TOP_RANKS,
    features: bool = True,
) -> TableStore:
    """Rank the pages of every hour, day, month and year, and write one CSV file per granularity.

    The files go to the `hourly`, `daily`, `monthly` and `yearly` folders and include all ties up to
    `rank_limit`. Invalid lines go to the `quarantine` table. If `features` is set, the
    `hourly_features` table holds the hourly list with tokens and TF-IDF vectors, fitted on all
    hourly rows. Each output is replaced atomically, so an interrupted run is safe to retry.
    """
    store = TableStore(spark, output_folder)
    lines = read_count_files(spark, input_folder)
    with staging_area(spark) as save, store.transaction() as transaction:
        aggregated = save(aggregate_lines_with_rejects(lines, Granularity.HOUR))
        hourly_totals = select_totals(aggregated)

        def write_list(granularity: Granularity, top_list: DataFrame) -> None:
            write_top_list(top_list, granularity, store.root / granularity.adjective)

        def publish_hourly() -> None:
            top_list = top_hourly_pages(hourly_totals, rank_limit)
            if features:
                top_list, corpus = run_concurrently(
                    spark,
                    partial(save, top_list),
                    partial(title_corpus, hourly_totals, save),
                )
                write_top_features(transaction, top_list, corpus)
            write_list(Granularity.HOUR, top_list)

        def publish_rollups(
            source_totals: DataFrame, level: Granularity, *coarser_levels: Granularity
        ) -> None:
            totals = save(roll_up(source_totals, level))
            actions = [partial(write_list, level, top_pages(totals, rank_limit))]
            if coarser_levels:
                actions.append(partial(publish_rollups, totals, *coarser_levels))
            run_concurrently(spark, *actions)

        run_concurrently(
            spark,
            publish_hourly,
            partial(
                publish_rollups,
                hourly_totals,
                Granularity.DAY,
                Granularity.MONTH,
                Granularity.YEAR,
            ),
            partial(transaction.replace, REJECTS, select_rejects(aggregated)),
        )
    return store
