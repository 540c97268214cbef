"""Load allocation policies from a file or a settings table."""

import json
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.errors import AeromarginError, PolicyError
from aeromargin.policy import AllocationPolicy


def read_policy_file(path: str) -> AllocationPolicy:
    """Load an allocation policy from a JSON or YAML file. YAML requires PyYAML."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return AllocationPolicy.from_mapping(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise AeromarginError(
            "Reading a YAML policy needs PyYAML; JSON does not."
        ) from error
    # BaseLoader keeps scalars as strings, so aircraft code 071 is not parsed as octal (57).
    return AllocationPolicy.from_mapping(yaml.load(text, yaml.BaseLoader))


def read_named_policy(settings_df: DataFrame, name: str) -> AllocationPolicy:
    """Load the policy for configuration ``name`` from a settings table."""
    config_df = settings_df.filter(F.col("config_name") == name)
    rows = config_df.select("cost_bucket", "setting", "amount").distinct().collect()
    if not rows:
        raise PolicyError(f"there is no configuration {name!r}")
    return AllocationPolicy.from_settings(rows)
