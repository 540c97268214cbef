"""Exactly-once ingestion of tickets and extract files."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from aeromargin.functions import named_expressions
from aeromargin.operators.extracts.lines import Extracts
from aeromargin.operators.extracts.loads import LINE_PARSERS
from aeromargin.schemas import BIGINT, STRING, build_schema
from aeromargin.session import get_shuffle_partitions, run_concurrently
from aeromargin.sources.feeds import TICKETS
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table

UNIQUE_TICKETS_SCHEMA = StructType(
    [field for field in TICKETS.schema if field.name != "received_at"]
)

LEDGER_SCHEMA = build_schema(
    file_id=BIGINT,
    feed=STRING,
    status=STRING,
    loaded_lines=BIGINT,
    quarantined_lines=BIGINT,
)


def batch_table(folder: Folder, name: str, schema: StructType) -> Table:
    """Return a table with one ``batch_no`` partition per micro-batch."""
    return Table(folder, name, build_schema(schema, batch_no=BIGINT), ["batch_no"])


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently: a retried batch overwrites its own partition."""
    batch_df = df.withColumn("batch_no", F.lit(batch_id).cast(BIGINT))
    table.replace_partitions(batch_df, regroup=False)


def append_new_tickets(tickets: DataFrame, *, table: Table) -> DataStreamWriter:
    """Deduplicate tickets on all columns except ``received_at`` and append the new ones.

    Streaming ``dropDuplicates`` sends every duplicate of a ticket to one task, whereas this
    aggregation combines them before the shuffle. It tracks the start times of the first and last
    micro-batches that contained each ticket, and a ticket is new while the two are equal.
    """
    unique_tickets = (
        tickets.withColumn("batch_time", F.current_timestamp())
        .groupBy(UNIQUE_TICKETS_SCHEMA.names)
        .agg(
            *named_expressions(
                first_seen="min(batch_time)", last_seen="max(batch_time)"
            )
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(table, batch_df.filter("first_seen = last_seen"), batch_id)

    return unique_tickets.writeStream.outputMode("update").foreachBatch(process_batch)


def load_extracts(files: DataFrame, *, folder: Folder) -> DataStreamWriter:
    """Load incoming CSV files into one typed table per feed, a quarantine table and a ledger.

    Each micro-batch writes its own partition to every table, with the ledger written last. A retry
    after a failure overwrites those partitions, so no file is loaded twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        extracts = Extracts.from_texts(batch_df, get_shuffle_partitions(spark)).stored()

        def write_and_read_back(name: str, df: DataFrame) -> DataFrame:
            table = batch_table(folder, name, df.schema)
            append_batch(table, df, batch_id)
            return table.read().filter(F.col("batch_no") == batch_id)

        def load_feed(feed: str) -> DataFrame:
            written_df = write_and_read_back(feed, LINE_PARSERS[feed](extracts.lines))
            return written_df.selectExpr("file_id", "true AS loaded")

        def write_quarantine() -> DataFrame:
            written_df = write_and_read_back("quarantine", extracts.quarantine())
            return written_df.filter("line_no > 0").selectExpr(
                "file_id", "false AS loaded"
            )

        line_dfs = run_concurrently(
            spark,
            write_quarantine,
            *(partial(load_feed, feed) for feed in LINE_PARSERS)
        )
        count_exprs = named_expressions(
            loaded_lines="count_if(loaded)", quarantined_lines="count_if(NOT loaded)"
        )
        line_counts = (
            reduce(DataFrame.unionByName, line_dfs).groupBy("file_id").agg(*count_exprs)
        )
        file_statuses = extracts.layouts.selectExpr(
            "file_id", "feed", "coalesce(refusal, 'loaded') AS status"
        )
        ledger = batch_table(folder, "ledger", LEDGER_SCHEMA)
        append_batch(
            ledger,
            file_statuses.join(line_counts, "file_id", "left").na.fill(0),
            batch_id,
        )

    return files.writeStream.foreachBatch(process_batch)
