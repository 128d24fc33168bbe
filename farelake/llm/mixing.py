"""Resample sources to target mixture weights using entropy balancing.

Each document gets a sampling rate of at most ``max_copies`` such that every source meets its token
target. The solution with minimum relative entropy to sampling each document once is

    rate = min(max_copies, exp(tilt * size))

with one exponential tilt parameter per source. The tilts minimise the convex dual and are found
with Newton's method, using one aggregation per iteration to compute the gradient and the Hessian.
Rates are then rounded to integer copy counts. Document text is never shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    rename_columns_by_position,
    create_literal_df,
    stored,
    text_or_empty,
)
from farelake.operators.joins import join_null_safe

Source = str | None
# Per-source weights, or a function that computes them from the sorted sources (nulls last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 100_000
MAX_ITERATIONS = 200

# Large enough that even a one-token document gets the maximum rate (or rate 0 when negated).
_MAX_TILT = 800.0


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))


@dataclass(frozen=True)
class Mix:
    """A fitted data mix. ``sources`` has one row per source and ``sizes`` one row per document."""

    sources: DataFrame
    sizes: DataFrame
    size: Column
    max_copies: int

    def plan(self) -> DataFrame:
        """Return each document's size, rate and copy count, with its source's size and target."""
        columns = [
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        ]
        return self._with_copies(self.sizes).select(*columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row the mix was fitted on by its copy count, preserving all columns."""
        input_cols = rename_columns_by_position(docs).columns
        sized_df = docs.select("*", *_document_size_columns(self.size)).toDF(
            *input_cols, "doc_id", "source", "size"
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return (
            self._with_copies(sized_df)
            .select(*input_cols, repeats)
            .select(*input_cols)
            .toDF(*docs.columns)
        )

    def _with_copies(self, sizes_df: DataFrame) -> DataFrame:
        rates_df = _with_sampling_rates(sizes_df, self.sources, self.max_copies)
        should_round_up = F.coalesce(F.col("priority") <= F.col("cut"), F.lit(False))
        return rates_df.withColumn(
            "copies", F.floor("rate") + should_round_up.cast("long")
        )


def fit_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
) -> Mix:
    """Fit a mix that allocates ``budget_share`` of all tokens across sources by ``weights``.

    ``size`` is a document's token count and defaults to its word count. No document is sampled more
    than ``max_copies`` times. Each source ends up within half a document of its token target, and
    results are deterministic regardless of partitioning. Raises ``ValueError`` if ``source`` has
    more than ``MAX_SOURCES`` distinct values.

    Null is treated as a regular source, and a source without a weight gets no tokens. A document of
    size 0 is sampled once. Rows with the same id, source and size are rounded as one document.
    """
    spark = docs.sparkSession
    size = word_count() if size is None else size
    sizes_df = stored(docs.select(*_document_size_columns(size)), "mix-sizes")
    histogram_df = stored(sizes_df.groupBy("source", "size").count(), "mix-histogram")

    source_sizes = _source_sizes(histogram_df)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    limits = {
        source: max_copies * source_size for source, source_size in source_sizes.items()
    }
    targets = allocate_budget(
        budget_share * sum(source_sizes.values()), weights, limits
    )
    tilts = _solve_tilts(histogram_df, targets, limits, max_copies)

    source_params = {"source_size": source_sizes, "target": targets, "tilt": tilts}
    thresholds = _find_rounding_thresholds(
        _with_sampling_rates(
            sizes_df, _build_source_lookup(spark, **source_params), max_copies
        ),
        sizes_df.count(),
    )
    return Mix(
        _build_source_lookup(spark, **source_params, cut=thresholds),
        sizes_df,
        size,
        max_copies,
    )


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a budget by weight, redistributing any excess over a source's limit proportionally."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight cannot be negative")
    weighted_sources = [source for source in limits if weights.get(source)]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    targets = dict.fromkeys(limits, 0.0)
    for source in sorted(
        weighted_sources, key=lambda source: limits[source] / weights[source]
    ):
        targets[source] = float(
            min(limits[source], budget * weights[source] / remaining_weight)
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def _document_size_columns(size: Column) -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
    ]


def _source_sizes(histogram_df: DataFrame) -> dict[Source, int]:
    """Return the token count per source, with sources in code point order and nulls last."""
    totals = histogram_df.groupBy("source").agg(F.sum(F.col("size") * F.col("count")))
    totals = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(totals)


def _build_source_lookup(
    spark: SparkSession, **columns: Mapping[Source, float]
) -> DataFrame:
    """Build a broadcast lookup table with one row per source in the first column's mapping."""
    rows = [
        {
            "source": source,
            **{name: values.get(source) for name, values in columns.items()},
        }
        for source in next(iter(columns.values()))
    ]
    fields = (
        f"{name}: {'long' if name == 'source_size' else 'double'}" for name in columns
    )
    return F.broadcast(
        create_literal_df(spark, rows, f"source: string, {', '.join(fields)}")
    )


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


@dataclass
class _NewtonSolver:
    """Newton solver for one tilt, bracketed because the rate cap makes the Hessian discontinuous."""

    target: float
    tilt: float = 0.0
    low: float = -_MAX_TILT
    high: float = _MAX_TILT

    def is_done(self, tokens: float) -> bool:
        return math.isclose(tokens, self.target, rel_tol=1e-12, abs_tol=0.01)

    def step(self, tokens: float, hessian: float) -> None:
        gradient = tokens - self.target
        if gradient < 0:
            self.low = self.tilt
        else:
            self.high = self.tilt
        newton_tilt = self.tilt - gradient / hessian if hessian else math.inf
        self.tilt = (
            newton_tilt
            if self.low < newton_tilt < self.high
            else (self.low + self.high) / 2
        )


def _solve_tilts(
    histogram_df: DataFrame,
    targets: Mapping[Source, float],
    limits: Mapping[Source, float],
    max_copies: int,
) -> dict[Source, float]:
    """Solve the dual for each source's tilt. Sources are disjoint, so the Hessian is diagonal."""
    tilts = {
        source: _MAX_TILT for source in targets if targets[source] >= limits[source]
    }
    tilts |= {source: -_MAX_TILT for source in targets if targets[source] <= 0}
    solvers = {
        source: _NewtonSolver(targets[source])
        for source in targets
        if source not in tilts
    }

    rate = _sampling_rate(max_copies)
    tokens = rate * F.col("size") * F.col("count")
    hessian_term = F.when(rate < max_copies, tokens * F.col("size")).otherwise(0.0)
    for _ in range(MAX_ITERATIONS):
        if not solvers:
            return tilts
        current_tilts = {source: solver.tilt for source, solver in solvers.items()}
        joined_df = join_null_safe(
            histogram_df,
            _build_source_lookup(histogram_df.sparkSession, tilt=current_tilts),
            ["source"],
        )
        totals_df = joined_df.groupBy("source").agg(F.sum(tokens), F.sum(hessian_term))
        for source, expected_tokens, hessian in totals_df.collect():
            if solvers[source].is_done(expected_tokens):
                # Round off the last digits, which depend on floating-point summation order.
                tilts[source] = float(f"{solvers.pop(source).tilt:.9e}")
            else:
                solvers[source].step(expected_tokens, hessian)
    raise ArithmeticError(f"No rates were found for {list(solvers)}")


def _with_sampling_rates(
    sizes_df: DataFrame, sources_df: DataFrame, max_copies: int
) -> DataFrame:
    """Add each document's ``rate`` and, for non-integer rates, its ``priority`` for rounding up.

    Uses Pareto sampling: a priority is in [0, 1] and falls below 0.5 with probability equal to the
    fractional part of the rate.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "source", "size"), 12) + 0.5
    ) / 2.0**52
    fraction = F.col("rate") % 1
    numerator = uniform * (1 - fraction)
    return (
        join_null_safe(sizes_df, sources_df, ["source"])
        .withColumn("rate", _sampling_rate(max_copies))
        .withColumn(
            "priority",
            F.when(fraction > 0, numerator / (numerator + (1 - uniform) * fraction)),
        )
    )


def _find_rounding_thresholds(
    rates_df: DataFrame, num_docs: int
) -> dict[Source, float]:
    """Find the priority threshold for rounding up that brings each source closest to its target.

    Token counts are first aggregated into about ``sqrt(num_docs)`` priority buckets. Only the
    bucket where a source reaches its target needs sorting, so no task sorts an entire source.
    """
    num_buckets = math.isqrt(num_docs) + 1
    rates_df = rates_df.withColumn("cell", F.floor(F.col("priority") * num_buckets))
    source_window = Window.partitionBy("source")
    tokens = F.col("tokens")

    totals_df = rates_df.groupBy("source", "target", "cell").agg(
        F.sum(F.floor("rate") * F.col("size")).alias("sure"),
        F.sum(F.when(F.col("cell").isNotNull(), F.col("size"))).alias("tokens"),
    )
    preceding_tokens = F.sum(tokens).over(source_window.orderBy("cell")) - tokens
    remaining_tokens = (
        F.col("target") - F.sum("sure").over(source_window) - preceding_tokens
    )
    boundary_buckets_df = (
        totals_df.withColumn("missing", remaining_tokens)
        .where("missing > 0")
        .groupBy("source")
        .agg(F.max("cell").alias("cell"), F.min("missing").alias("missing"))
    )

    candidates_df = join_null_safe(
        rates_df, F.broadcast(boundary_buckets_df), ["source", "cell"]
    )
    candidates_df = candidates_df.groupBy("source", "missing", "priority").agg(
        F.sum("size").alias("tokens")
    )
    cumulative_midpoint = (
        F.sum(tokens).over(source_window.orderBy("priority")) - tokens / 2
    )
    thresholds_df = (
        candidates_df.withColumn(
            "taken", F.when(cumulative_midpoint <= F.col("missing"), F.col("priority"))
        )
        .groupBy("source")
        .agg(F.max("taken"), F.min("priority"))
    )
    return {
        source: math.nextafter(min_priority, -1) if threshold is None else threshold
        for source, threshold, min_priority in thresholds_df.collect()
    }
