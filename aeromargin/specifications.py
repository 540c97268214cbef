"""SQL specs: reference queries in the DuckDB dialect, used to validate job output.

Each spec lives in a ``sql`` directory next to the code it describes and favors clarity over speed.
A spec may select from the raw tables and from any other spec, referenced by its file name.
``received_before('2024-11-01', name)`` evaluates a spec over the filings received before that date.
"""

import re
from functools import cache
from pathlib import Path

from aeromargin.sources.feeds import FILING_FEEDS


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec called ``name`` exists."""
    return name in _load_sql_files()


def build_spec_sql(name: str) -> str:
    """Build the query for spec ``name``, with all of its dependencies included as CTEs."""
    sql_by_name, ctes = _load_sql_files(), {}

    def add_cte(spec_name: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[spec_name]):
            if source in sql_by_name and source not in ctes:
                add_cte(source)
        sql = re.sub(
            r"received_before\('([\d-]+)', (\w+)\)",
            _expand_received_before,
            sql_by_name[spec_name],
        )
        ctes[spec_name] = f"{spec_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _expand_received_before(call: re.Match) -> str:
    cutoff_date, name = call.groups()
    cutoff_filter = f"received_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00'"
    ctes = (
        f"{feed.name} AS (FROM main.{feed.name} WHERE {cutoff_filter})"
        for feed in FILING_FEEDS.values()
    )
    return f"(WITH {', '.join(ctes)} FROM ({build_spec_sql(name)}))"
