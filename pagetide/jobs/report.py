"""Report job: add labels and timestamps to the highest ranks of each top list for plotting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.runtime import run_concurrently
from pagetide.sources.csv_files import read_top_list
from pagetide.sources.store import Table, TableStore

RANK_BOUND = 26
BLANK_TITLE_LABEL = "main page"

REPORTS = {
    granularity: Table(
        f"{granularity.adjective}_report",
        "time timestamp_ntz, pagename string, projectcode string, pagename_projectcode string, "
        "pageviews bigint, bytes bigint, period_rank int",
    )
    for granularity in Granularity
}


def build_report_rows(top_list: DataFrame, rank_bound: int = RANK_BOUND) -> DataFrame:
    """Return the totals with a rank less than `rank_bound`, each with a `time` and a legend label.

    An empty title is shown as "main page", but is not merged with a page of that name.
    """
    title = F.coalesce(F.nullif("pagename", F.lit("")), F.lit(BLANK_TITLE_LABEL))
    return top_list.filter(F.col("period_rank") < rank_bound).select(
        F.col("period_start").alias("time"),
        title.alias("pagename"),
        "projectcode",
        F.concat_ws("_", title, "projectcode").alias("pagename_projectcode"),
        "pageviews",
        "bytes",
        "period_rank",
    )


def publish_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rank_bound: int = RANK_BOUND,
) -> TableStore:
    """Build one report table per CSV folder: `hourly`, `daily`, `monthly` and `yearly`.

    `rank_bound` is exclusive: the default keeps ranks 1 to 25, including ties.
    """
    store = TableStore(spark, output_folder)
    with store.transaction() as transaction:

        def publish(granularity: Granularity) -> None:
            top_list = read_top_list(
                spark, granularity, f"{input_folder}/{granularity.adjective}"
            )
            transaction.replace(
                REPORTS[granularity], build_report_rows(top_list, rank_bound)
            )

        run_concurrently(
            spark, *(partial(publish, granularity) for granularity in Granularity)
        )
    return store
