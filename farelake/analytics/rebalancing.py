"""Moves of empty cabs from zones where trips end to zones where trips begin."""

import sys
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.analytics.fleet import compute_zone_flows
from farelake.analytics.network import MIN_LEG_TRIPS, fastest_zone_paths
from farelake.functions.clock import HOURS_PER_DAY, in_period
from farelake.session import truncate_lineage

_MOVE_SCHEMA = (
    "hour_of_day int, from_id long, to_id long, cabs long, minutes_per_cab double"
)

# The solver travels with its tasks, so the executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebalance_empty_cabs(
    silver: DataFrame,
    first_day: date,
    last_day: date,
    min_leg_trips: int = MIN_LEG_TRIPS,
) -> DataFrame:
    """For each hour of an average day, the moves that fill the most shortfall in the least time.

    A zone's surplus is its dropoffs minus its pickups in that hour, per day from ``first_day`` to
    ``last_day``. So 0.5 ``cabs`` means one every other day. Driving times are those of the fastest
    chain of legs with ``min_leg_trips`` each; a zone that no chain reaches keeps its imbalance.
    """
    days = (last_day - first_day).days + 1
    if days < 1:
        raise ValueError("The period ends before it begins")
    planned = silver.where(in_period(F.col("pickup_date"), first_day, last_day))
    surpluses = compute_zone_flows(planned).select(
        "hour_of_day",
        "locationid",
        (F.col("dropoffs") - F.col("pickups")).alias("surplus"),
    )
    moves = plan_moves(
        truncate_lineage(surpluses), fastest_zone_paths(silver, min_leg_trips)
    )
    return moves.withColumns(
        {total: F.col(total) / days for total in ("cabs", "total_minutes")}
    )


def plan_moves(surpluses: DataFrame, travel_times: DataFrame) -> DataFrame:
    """Solve each hour's transportation problem exactly, in a task of its own.

    A problem has at most one row per pair of zones, however many trips there are.
    """
    spare = surpluses.where(F.col("surplus") > 0).select(
        "hour_of_day",
        F.col("locationid").alias("from_id"),
        F.col("surplus").alias("spare"),
    )
    short = surpluses.where(F.col("surplus") < 0).select(
        "hour_of_day",
        F.col("locationid").alias("to_id"),
        (-F.col("surplus")).alias("short"),
    )
    return (
        travel_times.select(
            "from_id", "to_id", F.col("best_minutes").alias("minutes_per_cab")
        )
        .join(spare, "from_id")
        .join(short, ["hour_of_day", "to_id"])
        .repartitionById(HOURS_PER_DAY, "hour_of_day")
        .groupBy("hour_of_day")
        .applyInPandas(_plan_hour, _MOVE_SCHEMA)
        .withColumn("total_minutes", F.col("cabs") * F.col("minutes_per_cab"))
    )


def _plan_hour(options: pd.DataFrame) -> pd.DataFrame:
    _, first_from, origin = np.unique(
        options["from_id"], return_index=True, return_inverse=True
    )
    _, first_to, target = np.unique(
        options["to_id"], return_index=True, return_inverse=True
    )
    # Whole milliseconds add up exactly, so equal plans never look better than one another.
    cost = np.full((len(first_from), len(first_to)), np.inf)
    cost[origin, target] = np.rint(options["minutes_per_cab"] * 60_000)
    supply = options["spare"].to_numpy()[first_from]
    demand = options["short"].to_numpy()[first_to]
    moves = options.assign(
        cabs=solve_min_cost_flow(cost, supply, demand)[origin, target]
    )
    return moves.loc[moves["cabs"] > 0].drop(columns=["spare", "short"])


def solve_min_cost_flow(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """The largest flow from rows to columns at the least cost, by successive shortest paths."""
    supply, demand = supply.copy(), demand.copy()
    flow = np.zeros(cost.shape, dtype=np.int64)
    while (path := _find_augmenting_path(cost, flow, supply, demand)) is not None:
        rows, columns = path
        undone = rows[:-1], columns[1:]
        amount = min(supply[rows[-1]], demand[columns[0]], *flow[undone])
        flow[rows, columns] += amount
        flow[undone] -= amount
        supply[rows[-1]] -= amount
        demand[columns[0]] -= amount
    return flow


def _find_augmenting_path(
    cost: np.ndarray, flow: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """The cheapest way to move one more unit, undoing earlier moves if that pays; end first."""
    used_rows, used_columns = np.nonzero(flow)
    to_row = np.where(supply > 0, 0.0, np.inf)
    to_column = np.full(len(demand), np.inf)
    row_via = np.full(len(supply), -1)
    column_via = np.full(len(demand), -1)
    active = np.flatnonzero(supply)
    while active.size:
        offers = to_row[active, None] + cost[active]
        best = offers.min(axis=0)
        better = best < to_column
        to_column[better], column_via[better] = (
            best[better],
            active[offers.argmin(axis=0)[better]],
        )
        refunds = to_column[used_columns] - cost[used_rows, used_columns]
        gains = np.flatnonzero(refunds < to_row[used_rows])
        gains = gains[np.argsort(refunds[gains], kind="stable")]
        active, first = np.unique(used_rows[gains], return_index=True)
        to_row[active], row_via[active] = (
            refunds[gains[first]],
            used_columns[gains[first]],
        )
    to_open_column = np.where(demand > 0, to_column, np.inf)
    column = to_open_column.argmin()
    if np.isinf(to_open_column[column]):
        return None
    rows, columns = [], []
    while column >= 0:
        columns.append(column)
        rows.append(column_via[column])
        column = row_via[rows[-1]]
    return np.array(rows), np.array(columns)
