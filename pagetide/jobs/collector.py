"""Aggregate the access log into hourly count files and daily page rankings."""

from pyspark.sql import DataFrame

from pagetide.functions.periods import Granularity
from pagetide.operators.counts import accepted_counts
from pagetide.operators.ranking import TOP_RANKS, top_pages
from pagetide.operators.requests import PAGE_SITE, snapshot_counts
from pagetide.operators.rollups import page_totals
from pagetide.operators.sharing import fence
from pagetide.sources.count_files import read_count_files, write_count_files
from pagetide.sources.csv_files import write_top_list


def collect_snapshots(
    log: DataFrame, output_folder: str, site: str = PAGE_SITE
) -> list[str]:
    """Write one gzipped count file per hour of the log and return the file paths.

    A rerun overwrites only the files for the hours it covers.
    """
    return write_count_files(snapshot_counts(log, site), output_folder)


def publish_log_top_pages(
    log: DataFrame,
    output_folder: str,
    rank_limit: int = TOP_RANKS,
    site: str = PAGE_SITE,
) -> str:
    """Write hourly count files to `counts`, then write their daily top pages to `daily` as CSV.

    Returns the location of the daily ranking. Fails if a written line cannot be parsed back.
    """
    paths = collect_snapshots(log, f"{output_folder}/counts", site)
    counts = accepted_counts(read_count_files(log.sparkSession, paths), strict=True)
    location = f"{output_folder}/{Granularity.DAY.adjective}"
    ranked_pages = top_pages(fence(page_totals(counts, Granularity.DAY)), rank_limit)
    write_top_list(ranked_pages, Granularity.DAY, location)
    return location
