"""Allocate costs under every named configuration in a settings table in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import finite_or_null, sum_columns
from aeromargin.operators import allocation
from aeromargin.operators.joins import (
    broadcast_if_small,
    join_skewed_summary,
    join_summary,
)
from aeromargin.policy import FUEL, WEIGHTED_ACTIVITIES
from aeromargin.schemas import CARRIER_MONTH

_WEIGHT_CONDITIONS = {
    f"{bucket}_by_{activity}": f"cost_bucket = '{bucket}' AND setting = '{activity}'"
    for bucket, activities in WEIGHTED_ACTIVITIES.items()
    for activity in activities
}


def pivot_configurations(settings: DataFrame) -> DataFrame:
    """Pivot to one row per ``config_name``, with burn rates, weights and ``unknown`` setting names.

    Null and non-finite amounts are treated as missing, and a missing weight defaults to 0.
    """
    is_rate = f"cost_bucket = '{FUEL.name}'"
    is_known = " OR ".join([is_rate, *_WEIGHT_CONDITIONS.values()])
    rate_filter = f"FILTER (WHERE {is_rate} AND amount IS NOT NULL)"
    unknown_settings = f"collect_set(concat_ws('.', cost_bucket, setting)) FILTER (WHERE NOT ({is_known}))"
    weights = {
        col: f"nvl(max(amount) FILTER (WHERE {cond}), 0)"
        for col, cond in _WEIGHT_CONDITIONS.items()
    }
    columns = named_expressions(
        unknown=f"array_join(sort_array({unknown_settings}), ', ')",
        burn_rates=f"map_from_entries(collect_list(struct(setting, amount)) {rate_filter})",
        fallback_rate=f"nvl(min(amount) {rate_filter}, 1)",
        **weights,
    )
    grouped = settings.groupBy("config_name", "cost_bucket", "setting")
    return (
        grouped.agg(F.max(finite_or_null("amount")).alias("amount"))
        .groupBy("config_name")
        .agg(*columns)
    )


def allocate_per_configuration(
    routes: DataFrame, network: DataFrame, financials: DataFrame, configs: DataFrame
) -> DataFrame:
    """Compute route costs and margin for each row of ``configs``, from :func:`pivot_configurations`.

    Each route is joined to its carrier-month pool once, then exploded over the pool's array of total
    burns per configuration. Shuffles therefore do not grow with the number of configurations, as
    long as those can be broadcast. If the pools are too large to broadcast, only the routes of the
    smaller pools are shuffled. ``routes`` and ``network`` should be cheap to read more than once.
    """
    fleets = allocation.fill_missing_traffic(network).groupBy(
        *CARRIER_MONTH, "fleet_type"
    )
    fleets = fleets.agg(
        *sum_columns(*allocation.COST_DRIVERS, "asms", "rpms"),
        F.expr("count(*) AS routes"),
    )
    pools = allocation.build_cost_pools(fleets, financials, {"routes": F.col("routes")})
    pools = pools.join(_compute_network_burns(fleets, configs), CARRIER_MONTH)
    priced_routes = allocation.with_revenue(routes)
    joined = join_skewed_summary(priced_routes, pools, CARRIER_MONTH, "network_routes")
    exploded = joined.select("*", F.inline("burns")).drop("burns", "network_routes")
    shares = _with_fuel_burn(join_summary(exploded, configs, ["config_name"]))
    shares = shares.withColumns(allocation.pool_share_columns("burn"))
    costs = allocation.allocated_cost_columns(
        lambda bucket, activity: F.col(f"{bucket}_by_{activity}")
    )
    return allocation.with_margin(shares.withColumns(costs))


def _compute_network_burns(fleets: DataFrame, configs: DataFrame) -> DataFrame:
    """Build each carrier-month's ``burns`` array of ``config_name`` and ``network_burn`` pairs.

    Configurations are hashed into as many slots as there are configurations, and each fleet row is
    replicated to every slot. This makes the cross join an equi-join, which works whether or not
    the configurations can be broadcast.
    """
    num_slots = max(configs.count(), 1)
    salted_configs = configs.withColumn(
        "slot", F.pmod(F.hash("config_name"), F.lit(num_slots))
    )
    replicated_fleets = fleets.selectExpr(
        "*", f"explode(sequence(0, {num_slots - 1})) AS slot"
    )
    fleet_burns = _with_fuel_burn(
        replicated_fleets.join(broadcast_if_small(salted_configs), "slot")
    )
    totals = fleet_burns.groupBy(*CARRIER_MONTH, "config_name").agg(
        F.expr("sum(burn) AS network_burn")
    )
    burns_array = F.expr("collect_list(struct(config_name, network_burn)) AS burns")
    return totals.groupBy(CARRIER_MONTH).agg(burns_array)


def _with_fuel_burn(df: DataFrame) -> DataFrame:
    rate = F.expr("nvl(try_element_at(burn_rates, fleet_type), fallback_rate)")
    with_rate = df.withColumn("rate", rate).drop("burn_rates")
    return with_rate.withColumn("burn", F.expr("block_hours * rate"))
