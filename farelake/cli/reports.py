"""Commands that read the layers: mart pagination, dashboard views, analyses and models."""

import inspect
import json
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.analytics.catalogue import ANALYSES
from farelake.cli.invocation import (
    DATABASE,
    ROOT,
    SAVE,
    TARGET,
    Invocation,
    UsageError,
    argument,
    command,
    name_and_value,
    show,
)
from farelake.functions.clock import in_period
from farelake.jobs.bronze import read_bronze_trips_between, read_bronze_zones
from farelake.jobs.gold import read_marts
from farelake.jobs.silver import TRIPS_CLEANED
from farelake.models import cash, duration
from farelake.models.effects import TripEffects
from farelake.operators import paging, views
from farelake.operators.marts import HOURLY_MART, MARTS, PAYMENT_MART, ZONE_MART
from farelake.plans.catalogue import get_all_queries
from farelake.schema import DATE_PART_COLUMNS
from farelake.sources.datasets import read_dataset

MARTS_BY_NAME = {mart.name: mart for mart in MARTS}
VIEWS = {
    "demand_curve": (HOURLY_MART, views.demand_curve),
    "payment_mix": (PAYMENT_MART, views.payment_mix),
    "top_zones_report": (ZONE_MART, views.top_zones_report),
    "fare_profile": (HOURLY_MART, views.fare_profile),
}
MODELS = {
    "duration": (duration.fit_duration_model, duration.add_predicted_minutes),
    "cash": (cash.fit_cash_model, cash.add_cash_probability),
}


def parameter(pair: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, reading the value as a date or JSON and falling back to a string."""
    name, raw_value = name_and_value(pair)
    try:
        return name, (
            date.fromisoformat(raw_value)
            if raw_value.count("-") == 2
            else json.loads(raw_value)
        )
    except ValueError:
        return name, raw_value


PARAMETERS = argument(
    "--set",
    action="append",
    default=[],
    type=parameter,
    metavar="NAME=VALUE",
    help="a parameter",
)
PERIOD = (
    argument(
        "--first-day",
        type=date.fromisoformat,
        help="read no earlier days, as YYYY-MM-DD",
    ),
    argument("--last-day", type=date.fromisoformat, help="read no later days"),
)
MODEL = (
    argument("kind", choices=MODELS),
    argument("--model", required=True, help="the model's JSON file"),
)


@command(
    "page",
    argument("mart", choices=MARTS_BY_NAME),
    ROOT,
    TARGET,
    argument("--skip", type=int, default=0, help="rows to pass over"),
    argument(
        "--limit",
        type=int,
        default=paging.DEFAULT_PAGE_SIZE,
        help="rows; negative for all",
    ),
)
def page(call: Invocation) -> None:
    """Print one page of a published mart as JSON."""
    mart = MARTS_BY_NAME[call.mart]
    page_df = paging.get_mart_page(
        mart, call.gold.read(mart.table), call.skip, call.limit
    )
    print(paging.page_to_json(mart, page_df).first().body)


@command(
    "pages",
    argument(
        "--requests",
        required=True,
        help="Parquet: request_id, mart, skip_rows, limit_rows",
    ),
    ROOT,
    TARGET,
    SAVE,
    argument(
        "--json",
        action="store_true",
        help="one JSON document per request instead of rows",
    ),
)
def pages(call: Invocation) -> None:
    """Answer a whole table of page requests from the published marts."""
    paginate = paging.render_pages if call.json else paging.serve_pages
    requests = read_dataset(call.spark, call.requests)
    call.deliver(paginate(requests, read_marts(call.gold)), call.root)


@command("view", argument("view", choices=VIEWS), ROOT, TARGET)
def view(call: Invocation) -> None:
    """Show a dashboard view of the published marts."""
    mart, build_view = VIEWS[call.view]
    show(views.with_display_labels(build_view(call.gold.read(mart.table))))


@command(
    "report",
    argument(
        "analysis", choices=ANALYSES, metavar="analysis", help=", ".join(ANALYSES)
    ),
    ROOT,
    DATABASE,
    *PERIOD,
    PARAMETERS,
    SAVE,
)
def report(call: Invocation) -> None:
    """Run an analysis over the stored layers, or over some of their days."""
    analysis = ANALYSES[call.analysis]
    readers = {
        "trips": partial(_landed_trips, call),
        "silver": partial(_clean_trips, call),
        "zones": lambda: read_bronze_zones(call.spark, call.root),
    }
    analysis_params = inspect.signature(analysis).parameters
    inputs = {name: read() for name, read in readers.items() if name in analysis_params}
    period = {"first_day": call.first_day, "last_day": call.last_day}
    inputs |= {
        name: day for name, day in period.items() if day and name in analysis_params
    }
    call.deliver(_run(analysis, **(inputs | dict(call.set))), call.root)


@command("train", *MODEL, ROOT, DATABASE, *PERIOD)
def train(call: Invocation) -> None:
    """Fit a model to the stored clean trips and save it."""
    fit, _ = MODELS[call.kind]
    fit(_clean_trips(call), read_bronze_zones(call.spark, call.root)).save(
        call.spark, call.model
    )


@command("score", *MODEL, ROOT, DATABASE, *PERIOD, SAVE)
def score(call: Invocation) -> None:
    """Add a saved model's predictions to the stored clean trips."""
    _, predict = MODELS[call.kind]
    model = TripEffects.load(call.spark, call.model)
    zones = read_bronze_zones(call.spark, call.root)
    call.deliver(predict(_clean_trips(call), zones, model), call.root)


@command(
    "query",
    argument(
        "query",
        choices=get_all_queries(),
        metavar="query",
        help="see the command 'queries'",
    ),
    argument("--tables", required=True, help="folder of <name>.parquet tables"),
    PARAMETERS,
    SAVE,
)
def query(call: Invocation) -> None:
    """Run a named query over a folder of plain tables, without building the layers first."""
    query_fn = get_all_queries()[call.query]
    call.deliver(
        _run(query_fn, spark=call.spark, data_dir=call.tables, **dict(call.set)),
        call.tables,
    )


def _run(function: Callable[..., DataFrame], **kwargs: Any) -> DataFrame:
    try:
        inspect.signature(function).bind(**kwargs)
    except TypeError as error:
        raise UsageError(f"{function.__name__}: {error}; see --set") from error
    return function(**kwargs)


def _landed_trips(call: Invocation) -> DataFrame:
    trips = read_bronze_trips_between(
        call.spark, call.root, call.first_day, call.last_day
    )
    return trips.drop(*DATE_PART_COLUMNS)


def _clean_trips(call: Invocation) -> DataFrame:
    date_filter = in_period(F.col("pickup_date"), call.first_day, call.last_day)
    return call.silver.read(TRIPS_CLEANED).where(date_filter)


COMMANDS = (page, pages, view, report, train, score, query)
