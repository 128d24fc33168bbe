"""Graph analytics with zones as nodes and the trips between them as edges.

Trips are aggregated once into an edge table with at most one row per zone pair. Each iteration
joins on that table, and lineage is periodically truncated using the shared checkpoint directory.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import SECONDS_PER_MINUTE, trip_seconds
from farelake.operators.joins import MAX_BROADCAST_ROWS, measured
from farelake.operators.order_statistics import compute_exact_medians
from farelake.operators.totals import fare_total_aggs, mean_fare
from farelake.schema import ROUTE_KEYS
from farelake.session import truncate_lineage

DAMPING_FACTOR = 0.85
RANK_TOLERANCE = 1e-11
TRIPS_AHEAD = 10
MIN_LEG_TRIPS = 3

EDGE_KEY = ("from_id", "to_id")

_STEPS_PER_CHECKPOINT = 8


def zone_flow_rank(
    silver: DataFrame,
    zones: DataFrame,
    follow_chance: float = DAMPING_FACTOR,
    tolerance: float = RANK_TOLERANCE,
) -> DataFrame:
    """Compute each zone's PageRank, weighted by trip count and damped by ``follow_chance``.

    Teleports, including those from zones with no departures, go through a virtual node so that each
    iteration is a single join. Iteration stops when no relative score change exceeds ``tolerance``.
    Scores (one row per zone) are kept in one partition to avoid a shuffle when edges are broadcast.
    """
    if not 0 <= follow_chance < 1:
        raise ValueError("follow_chance must be at least 0 and below 1")
    transitions = measured(
        _build_transitions_with_teleport(silver, zones, follow_chance)
    )
    scores = transitions.select(
        F.col("from_id").alias("id"), F.lit(1.0).alias("score")
    ).distinct()
    join_condition = F.col("id").eqNullSafe(F.col("from_id"))
    dst_id = F.col("to_id").alias("id")
    new_score = F.sum(F.col("score") * F.col("chance")).alias("score")
    previous_score = F.max(F.when(F.col("stays"), F.col("score"))).alias("last_score")
    scores = _iterate_until_converged(
        scores,
        lambda df: df.coalesce(1)
        .join(transitions, join_condition)
        .groupBy(dst_id)
        .agg(new_score, previous_score),
        unsettled=F.abs(F.col("last_score") / F.col("score") - 1) > tolerance,
    )
    global_window = Window.partitionBy()
    return zones.join(scores, F.col("locationid") == F.col("id")).select(
        "locationid",
        "borough",
        "zone",
        (F.col("score") / F.sum("score").over(global_window)).alias("score"),
    )


def zone_earning_value(
    silver: DataFrame, zones: DataFrame, trips_ahead: int = TRIPS_AHEAD
) -> DataFrame:
    """Compute expected fares and minutes over the next ``trips_ahead`` trips, by starting zone.

    Trips form a Markov chain: each starts in the zone where the previous one ended. Expected values
    (one row per zone) are kept in one partition to avoid a shuffle when edges are broadcast.
    """
    routes = (
        silver.groupBy(*ROUTE_KEYS)
        .agg(
            *fare_total_aggs(),
            (F.avg(trip_seconds()) / SECONDS_PER_MINUTE).alias("minutes"),
        )
        .withColumns({"chance": _share_of_departures(), "fare": mean_fare()})
        .select(*ROUTE_KEYS, "chance", "fare", "minutes")
    )
    # Zero-probability self-loops stop the join from dropping zones with no departures.
    self_loops = zones.select("locationid", "locationid", *[F.lit(0.0)] * 3)
    edges = measured(routes.union(self_loops))
    metrics = {"expected_fares": "fare", "expected_minutes": "minutes"}
    values = zones.select("locationid", *(F.lit(0.0).alias(name) for name in metrics))
    value_aggs = [
        F.sum(F.col("chance") * (F.col(edge_column) + F.col(name))).alias(name)
        for name, edge_column in metrics.items()
    ]
    join_condition = F.col("dolocationid") == F.col("locationid")
    src_id = F.col("pulocationid").alias("locationid")
    for step in range(1, trips_ahead + 1):
        values = (
            values.coalesce(1)
            .join(edges, join_condition)
            .groupBy(src_id)
            .agg(*value_aggs)
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            values = truncate_lineage(values)
    return (
        zones.select("locationid", "borough", "zone")
        .join(values, "locationid")
        .withColumn("fare_per_minute", F.try_divide(*metrics))
    )


def fastest_zone_paths(
    silver: DataFrame, min_leg_trips: int = MIN_LEG_TRIPS
) -> DataFrame:
    """Return the shortest-path and direct travel times between zones.

    Edges connect distinct zones with at least ``min_leg_trips`` trips, weighted by median duration.
    """
    interzone_trips = silver.where(F.col("pulocationid") != F.col("dolocationid"))
    edges = truncate_lineage(
        compute_exact_medians(interzone_trips, ROUTE_KEYS, trip_seconds())
        .where(F.col("size") >= min_leg_trips)
        .select(*ROUTE_KEYS, "median")
        .toDF(*EDGE_KEY, "length")
    )
    direct_times = edges.withColumnRenamed("length", "direct")
    return (
        shortest_paths(edges)
        .join(direct_times, list(EDGE_KEY), "left")
        .select(
            *EDGE_KEY,
            (F.col("length") / SECONDS_PER_MINUTE).alias("best_minutes"),
            (F.col("direct") / SECONDS_PER_MINUTE).alias("direct_minutes"),
        )
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` from each ``from_id`` to every other reachable ``to_id``.

    Each iteration extends only the paths improved by the previous one, until none improve.
    Self-loops carry the rest forward. Paths are partitioned by source zone, so iterations need no
    shuffle as long as the edge table is small enough to broadcast.
    """
    destinations = edges.select(F.col("to_id").alias("via")).distinct()
    next_edges = measured(
        edges.toDF("via", "next_id", "leg_length")
        .withColumn("extends", F.lit(True))
        .union(
            destinations.select(
                "via", "via", F.lit(0.0), F.explode(F.lit([True, False]))
            )
        )
    )
    join_conditions = [
        F.col("to_id") == F.col("via"),
        F.col("improved") == F.col("extends"),
        F.col("next_id") != F.col("from_id"),
    ]
    min_length = F.min(F.col("length") + F.col("leg_length"))
    previous_length = F.min(F.when(F.col("next_id") == F.col("via"), F.col("length")))
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    def relax_edges(paths: DataFrame) -> DataFrame:
        return (
            paths.repartition(num_partitions, "from_id")
            .join(next_edges, join_conditions)
            .groupBy("from_id", F.col("next_id").alias("to_id"))
            .agg(
                min_length.alias("length"),
                (~min_length.eqNullSafe(previous_length)).alias("improved"),
            )
        )

    paths = _iterate_until_converged(
        edges.withColumn("improved", F.lit(True)), relax_edges, F.col("improved")
    )
    return paths.drop("improved")


def zone_catchments(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Link each zone to its most frequent other destination and label the connected components.

    Each zone has one outgoing edge, so all walks in a component end in the same cycle. Pointer
    jumping multiplies the walk length each round, finding the cycles in O(log n) rounds.
    """
    is_interzone = F.col("dolocationid") != F.col("pulocationid")
    sort_key = F.when(is_interzone, F.struct(-F.col("count"), F.col("dolocationid")))
    departures = (
        silver.groupBy(*ROUTE_KEYS)
        .count()
        .groupBy(F.col("pulocationid").alias("locationid"))
        .agg(
            F.min(sort_key)["dolocationid"].alias("main_destination"),
            F.sum("count").alias("trips"),
        )
    )
    walks = truncate_lineage(
        zones.join(departures, "locationid", "left").select(
            "locationid",
            "main_destination",
            F.coalesce("trips", F.lit(0)).alias("trips"),
            F.coalesce("main_destination", "locationid").alias("reached"),
            F.col("locationid").alias("lowest_passed"),
        )
    )
    zone_count, walk_length = walks.count(), 1
    while walk_length < zone_count:
        walks = truncate_lineage(
            _extend_walks(walks, _STEPS_PER_CHECKPOINT, zone_count)
        )
        walk_length *= 1 + _STEPS_PER_CHECKPOINT
    # The final jump starts inside the cycle, so ``lowest_ahead`` identifies that cycle.
    walks = _extend_walks(walks, 1, zone_count)
    catchment_window = Window.partitionBy("lowest_ahead")
    return walks.select(
        "locationid",
        "main_destination",
        F.min("locationid").over(catchment_window).alias("catchment_id"),
        F.count("*").over(catchment_window).cast("int").alias("catchment_zones"),
        F.sum("trips").over(catchment_window).alias("catchment_trips"),
    )


def _extend_walks(walks: DataFrame, num_jumps: int, zone_count: int) -> DataFrame:
    """Extend each walk ``num_jumps`` times by appending the input walk of its ``reached`` zone."""
    jump_lookup = walks.select("locationid", "reached", "lowest_passed").toDF(
        "reached", "reached_next", "lowest_ahead"
    )
    if zone_count <= MAX_BROADCAST_ROWS:
        jump_lookup = F.broadcast(jump_lookup)
    for _ in range(num_jumps):
        walks = (
            walks.drop("lowest_ahead")
            .join(jump_lookup, "reached")
            .withColumn("lowest_passed", F.least("lowest_passed", "lowest_ahead"))
            .drop("reached")
            .withColumnRenamed("reached_next", "reached")
        )
    return walks


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], unsettled: Column
) -> DataFrame:
    """Apply ``step`` until no row matches the ``unsettled`` predicate at a checkpoint."""
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = step(state)
        state = truncate_lineage(state)
        if state.where(unsettled).isEmpty():
            return state


def _share_of_departures() -> Column:
    return F.col("total_trips") / F.sum("total_trips").over(
        Window.partitionBy("pulocationid")
    )


def _build_transitions_with_teleport(
    silver: DataFrame, zones: DataFrame, follow_chance: float
) -> DataFrame:
    """Build transition probabilities for the zones and a virtual teleport node with a null ID.

    The teleport node retains part of its score, which prevents oscillation without changing the
    zones' relative scores. Every node has a self-loop, flagged by ``stays``.
    """
    edges = truncate_lineage(
        silver.groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("total_trips"))
        .select(*ROUTE_KEYS, (follow_chance * _share_of_departures()).alias("chance"))
    )
    outgoing_probs = edges.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.sum("chance").alias("followed")
    )
    zone_id = F.col("locationid")
    teleport_id = F.lit(None).cast("long")
    self_loop_prob = 0.25
    stack_exprs = (
        *(zone_id, zone_id, F.lit(0.0)),
        *(zone_id, teleport_id, 1 - F.coalesce("followed", F.lit(0.0))),
        *(teleport_id, zone_id, (1 - self_loop_prob) / F.col("zone_count")),
        *(teleport_id, teleport_id, self_loop_prob / F.col("zone_count")),
    )
    teleport_edges = (
        zones.join(outgoing_probs, "locationid", "left")
        .withColumn("zone_count", F.count("*").over(Window.partitionBy()))
        .select(F.stack(F.lit(4), *stack_exprs))
    )
    transitions = edges.union(teleport_edges).toDF(*EDGE_KEY, "chance")
    return transitions.withColumn("stays", F.col("from_id").eqNullSafe(F.col("to_id")))
