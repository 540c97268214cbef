"""Tests for the command-line interface."""

import pytest

from aeromargin import cli
from aeromargin.policy import AllocationPolicy
from aeromargin.sources.policies import read_policy_file
from tests.builders import cost, fuel, traffic, values, write_tables

POLICY_YAML = """
fuel:
  burn_rate_hr:
    071: 100
    B737-700: 300
labor:
  weights:
    departures: 1
"""


def test_options_match_job_signature():
    parse = cli.build_parser().parse_args
    assert parse(["load_factor_shock", "raw", "--points", "-5", "5"]).points == [-5, 5]
    options = parse(["fact_financials", "raw", "--strict", "--cost-unit", "1"])
    assert (options.strict, options.cost_unit, options.carrier) == (True, 1.0, "WN")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["--help"])
    assert set(cli.find_jobs()) <= set(capsys.readouterr().out.split())


def test_reads_json_policy(tmp_path):
    (tmp_path / "policy.json").write_text('{"fuel": {"burn_rate_hr": {"071": 5}}}')
    assert read_policy_file(str(tmp_path / "policy.json")) == AllocationPolicy(
        {"071": 5.0}
    )


def test_monthly_close_applies_yaml_policy(spark, tmp_path):
    pytest.importorskip("yaml")
    flights = [traffic(), traffic(aircraft_type="071")]
    data_dir = write_tables(
        tmp_path / "raw", traffic=flights, fuel=[fuel()], costs=[cost()]
    )
    policy_path = tmp_path / "policy.yaml"
    output_path = str(tmp_path / "result")
    policy_path.write_text(POLICY_YAML)
    options = ["--policy", str(policy_path), "--csv-out", output_path]
    assert cli.main(["route_economics", data_dir, *options]) == 0
    actual = values(
        spark.read.csv(output_path, header=True), "fleet_type", "total_cost"
    )
    assert actual == [("071", "8000.0"), ("B737-700", "14000.0")]


def test_invalid_input_returns_nonzero_exit_code(spark, tmp_path):
    data_dir = write_tables(tmp_path, fuel=[fuel(month=13)])
    assert cli.main(["monthly_fuel", data_dir, "--strict"]) == 1


def test_rejects_policy_file_with_misspelled_section(tmp_path):
    (tmp_path / "policy.json").write_text('{"labor": {"weight": {"departures": 1}}}')
    assert (
        cli.main(["route_economics", "raw", "--policy", str(tmp_path / "policy.json")])
        == 1
    )
