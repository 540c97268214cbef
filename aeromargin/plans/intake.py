"""Ingest unlabelled CSV files and raw tables, and stage them for later closes."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.operators.extracts.loads import LINE_PARSERS
from aeromargin.plans.inputs import open_extracts
from aeromargin.plans.notices import log_findings
from aeromargin.session import run_concurrently
from aeromargin.sources.feeds import FILING_FEEDS, Feed
from aeromargin.sources.landing import LandingTable
from aeromargin.sources.warehouse import Warehouse


def flat_folder_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: tuple[str, ...] = (),
    aliases: tuple[str, ...] = (),
) -> DataFrame:
    """Ingest a folder or the given files, inferring feeds from headers, and report on each file.

    A file's ``status`` is ``loaded`` if its header matches exactly one feed, otherwise ``not_csv``,
    ``hidden_name``, ``no_header``, ``unknown_layout`` or ``ambiguous``. Accepted lines are written
    to ``intake_<feed>``, all rejected input to ``intake_quarantine``, and this report to
    ``intake_files``. ``csv_month_close`` reads the ingested data when ``from_intake`` is set.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = open_extracts(
        spark, data_dir, aliases, files=files, by_header=True
    ).stored()

    def load_feed(feed: str) -> None:
        warehouse.save(f"intake_{feed}", LINE_PARSERS[feed](extracts.lines))

    write_quarantine = partial(
        warehouse.save, "intake_quarantine", extracts.quarantine()
    )
    run_concurrently(
        spark, write_quarantine, *(partial(load_feed, feed) for feed in LINE_PARSERS)
    )
    agg_exprs = named_expressions(
        loaded_lines="count_if(reason IS NULL)", quarantined_lines="count(reason)"
    )
    line_counts = extracts.lines.groupBy("file_id").agg(*agg_exprs)
    file_statuses = extracts.layouts.selectExpr(
        "file_id",
        "file_name",
        "coalesce(refusal, 'loaded') AS status",
        "feed AS detected_feed",
    )
    report = warehouse.save(
        "intake_files", file_statuses.join(line_counts, "file_id", "left").na.fill(0)
    )
    log_findings(
        report.filter("status != 'loaded'").select("file_name", "status"),
        "refused files",
    )
    return report


def feed_landing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load raw tables into landing tables sorted by normalized carrier, and count rows per carrier.

    Single-carrier jobs then read only that carrier's data. Rerun this after adding files: only
    the new files are loaded, and until then jobs fall back to the raw table.
    ``spellings`` counts the distinct raw variants of each carrier code.
    """
    root = Warehouse(spark, warehouse_dir).root

    def land_feed(name: str, feed: Feed) -> DataFrame:
        landing = LandingTable(root, data_dir, feed)
        landing.update()
        columns = named_expressions(
            feed=F.lit(name), carrier="clean_carrier", code=feed.carrier_column
        )
        return landing.table.read().select(*columns)

    landed_feeds = run_concurrently(
        spark, *(partial(land_feed, *item) for item in FILING_FEEDS.items())
    )
    agg_exprs = named_expressions(
        row_count="count(*)", spellings="count(DISTINCT code)"
    )
    return (
        reduce(DataFrame.union, landed_feeds).groupBy("feed", "carrier").agg(*agg_exprs)
    )


def make_intake_reader(
    spark: SparkSession, warehouse_dir: str
) -> Callable[[str], DataFrame]:
    """Return a function that reads a feed's accepted rows from its intake table."""
    folder = Warehouse(spark, warehouse_dir).folder
    return lambda feed: spark.read.parquet((folder / f"intake_{feed}").path)
