"""Jobs that inspect and ingest CSV extracts.

``data_dir`` holds either the ``extract_files`` table or the files themselves, in the subdirectories
``traffic``, ``fuel``, ``costs`` and ``tickets``. Without those, each file's feed is inferred from
its header. Single-feed loads also accept that feed's directory or a single file. ``files`` lists
the paths to read, either absolute or relative to ``data_dir``. ``aliases`` adds column aliases,
such as ``fuel.carrier=UNIQUE_CARRIER``.

An invalid file or line does not fail the load. Rejected files are recorded with their missing
fields in the ``refused_<feed>_files`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.functions.numbers import sum_columns
from aeromargin.operators import conform, financials
from aeromargin.operators.extracts import layouts, loads
from aeromargin.operators.extracts.lines import Extracts
from aeromargin.operators.fares import aggregate_quarterly_tickets
from aeromargin.plans import DEFAULT_CARRIER, DEFAULT_MONTH
from aeromargin.plans.facts import BASE_FACTS, StoredFacts
from aeromargin.plans.inputs import DeliveredFiles, open_extracts
from aeromargin.plans.intake import make_intake_reader
from aeromargin.plans.notices import log_findings
from aeromargin.policy import STANDARD_POLICY, AllocationPolicy
from aeromargin.schemas import CARRIER_MONTH, ROUTE_ECONOMICS_COLUMNS
from aeromargin.session import run_concurrently
from aeromargin.sources.warehouse import Warehouse

Names = tuple[str, ...]


def extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source file's raw and normalised column names to help detect schema drift."""
    return layouts.header_columns(open_extracts(spark, data_dir).layouts)


def extract_field_aliases(
    spark: SparkSession, data_dir: str, *, aliases: Names = ()
) -> DataFrame:
    """Return each source file's field-to-column mapping and whether all fields were resolved."""
    return layouts.field_sources(open_extracts(spark, data_dir, aliases).layouts).drop(
        "feed"
    )


def cost_column_discovery(
    spark: SparkSession, data_dir: str, *, aliases: Names = ()
) -> DataFrame:
    """List the columns in each cost file classified as labor, maintenance or station costs."""
    return layouts.cost_columns(open_extracts(spark, data_dir, aliases).layouts)


def extract_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Names = (),
    aliases: Names = (),
) -> DataFrame:
    """Write each rejected file and line, with its reason, to the ``extract_quarantine`` table."""
    quarantine = open_extracts(spark, data_dir, aliases, files=files).quarantine()
    return Warehouse(spark, warehouse_dir).save("extract_quarantine", quarantine)


def csv_traffic_union(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Names = (),
    aliases: Names = (),
) -> DataFrame:
    """Union all traffic files by column name into one typed table."""
    extracts = open_extracts(spark, data_dir, aliases, "traffic", files)
    _report_rejected_files(
        extracts, Warehouse(spark, warehouse_dir), "refused_traffic_files"
    )
    return loads.traffic_lines(extracts.lines)


def csv_fuel_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Names = (),
    aliases: Names = (),
) -> DataFrame:
    """Load the fuel files and return dollars, gallons and source file count per carrier-month."""
    extracts = open_extracts(spark, data_dir, aliases, "fuel", files)
    _report_rejected_files(
        extracts, Warehouse(spark, warehouse_dir), "refused_fuel_files"
    )
    return (
        DeliveredFiles.of(extracts)
        .fuel()
        .groupBy(CARRIER_MONTH)
        .agg(
            *sum_columns(*financials.FUEL_MEASURES),
            F.expr("count(DISTINCT file_id) AS files"),
        )
    )


def csv_cost_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Names = (),
    aliases: Names = (),
) -> DataFrame:
    """Load monthly labor, maintenance and station dollars per carrier from the cost files.

    The ``cost_files`` table records the columns and unit detected for each file.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = open_extracts(spark, data_dir, aliases, "costs", files)
    _report_rejected_files(extracts, warehouse, "refused_costs_files")
    reported_costs = loads.parse_reported_costs(extracts.lines)
    units = loads.detect_file_units(reported_costs)
    valid_files = extracts.layouts.filter("refusal IS NULL").select(
        "file_id", "file_name", "buckets"
    )
    warehouse.save("cost_files", valid_files.join(units, "file_id", "left"))
    return financials.build_monthly_costs(
        conform.filter_by_carrier(loads.convert_to_dollars(reported_costs, units), None)
    )


def csv_ticket_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files: Names = (),
    aliases: Names = (),
) -> DataFrame:
    """Load ticket files and aggregate tickets, passengers and revenue by carrier, quarter and market."""
    extracts = open_extracts(spark, data_dir, aliases, "tickets", files)
    _report_rejected_files(
        extracts, Warehouse(spark, warehouse_dir), "refused_tickets_files"
    )
    return aggregate_quarterly_tickets(DeliveredFiles.of(extracts).tickets())


def csv_month_close(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    month: str = DEFAULT_MONTH,
    policy: AllocationPolicy = STANDARD_POLICY,
    files: Names = (),
    aliases: Names = (),
    from_intake: bool = False,
) -> DataFrame:
    """Close a month from CSV: quarantine invalid input, build the facts, then allocate to routes.

    With ``from_intake``, ``data_dir`` is a warehouse populated by ``flat_folder_intake``.
    """
    warehouse = Warehouse(spark, warehouse_dir, carrier)
    if from_intake:
        ingested_files = DeliveredFiles(
            spark, make_intake_reader(spark, data_dir), carrier
        )
        facts = StoredFacts(ingested_files, warehouse)
        facts.rebuild(*BASE_FACTS)
    else:
        facts = store_delivered_facts(warehouse, data_dir, carrier, files, aliases)
    return facts.store_month(month, policy).select(ROUTE_ECONOMICS_COLUMNS)


def store_delivered_facts(
    warehouse: Warehouse,
    data_dir: str,
    carrier: str,
    files: Names = (),
    aliases: Names = (),
) -> StoredFacts:
    """Build and store a carrier's three base facts from CSV, and record rejected files and lines."""
    spark = warehouse.folder.spark
    extracts = open_extracts(spark, data_dir, aliases, files=files).stored(carrier)
    facts = StoredFacts(DeliveredFiles.of(extracts, carrier), warehouse)

    def report_rejections() -> None:
        _report_rejected_files(extracts, warehouse, "refused_files")
        quarantine = warehouse.save("extract_quarantine", extracts.quarantine())
        log_findings(
            quarantine.filter("line_no > 0").drop("line_text"), "refused lines"
        )

    run_concurrently(spark, lambda: facts.rebuild(*BASE_FACTS), report_rejections)
    return facts


def _report_rejected_files(
    extracts: Extracts, warehouse: Warehouse, table: str
) -> None:
    log_findings(
        warehouse.save(table, layouts.refused_files(extracts.layouts)), "refused files"
    )
