"""Offset/limit pagination of the marts, for a single page or a DataFrame of requests.

A missing or negative skip is treated as 0. A missing limit defaults to ``DEFAULT_PAGE_SIZE``; a
negative limit returns all remaining rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.formatting import json_page, json_record
from farelake.operators.joins import broadcast_if_small
from farelake.operators.marts import MART_KEYS, MART_MEASURES, Mart, union_marts

DEFAULT_PAGE_SIZE = 10
HTTP_OK = 200
HTTP_NOT_FOUND = 404

# Spark preallocates memory for a whole page, so larger bounds are first clamped to the row count.
_MAX_UNCHECKED_BOUND = 100_000


def paginate(
    df: DataFrame,
    order_by: Sequence[Column],
    skip: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of ``df`` in the given sort order."""
    if max(skip, limit) > _MAX_UNCHECKED_BOUND:
        row_count = df.count()
        skip = min(skip, row_count)
        limit = min(limit, row_count)
    remaining = df.orderBy(*order_by).offset(max(skip, 0))
    return remaining if limit < 0 else remaining.limit(limit)


def get_mart_page(
    mart: Mart, df: DataFrame, skip: int = 0, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of a mart, applying its sort order because stored tables are unordered."""
    return paginate(df.select(*mart.columns), mart.order(), skip, limit)


def page_to_json(mart: Mart, page: DataFrame) -> DataFrame:
    """Serialize a mart page to a single row with the JSON document in ``body``."""
    return _collect_sorted_records(mart, page).select(
        json_page(F.col("records")).alias("body")
    )


def serve_pages(requests: DataFrame, marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Return the page rows for each request. Requests that match no mart return no rows.

    Each request is exploded into just its row numbers and joined to the marts on those, which
    avoids shuffling the requests and prevents skew from popular pages.
    """
    mart_sizes = reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(mart.name).alias("mart"),
                F.lit(mart.table).alias("table"),
                F.count("*").alias("mart_rows"),
            )
            for mart, df in marts.items()
        ),
    )
    offset, page_size = _page_bounds(F.col("mart_rows"))
    row_numbers = F.sequence(offset + 1, offset + page_size)
    mart_rows = union_marts(marts).withColumnRenamed("mart", "table")
    return (
        requests.join(broadcast_if_small(mart_sizes), "mart")
        .where(page_size > 0)
        .select("request_id", "table", F.explode(row_numbers).alias("row_no"))
        .join(broadcast_if_small(mart_rows), ["table", "row_no"])
        .select("request_id", "row_no", *MART_KEYS, *MART_MEASURES)
    )


def render_pages(requests: DataFrame, marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Return one response per request, with an HTTP status, a row count and a JSON body.

    Each mart row is serialized once, and pages are sliced from the resulting array.
    """
    mart_records = reduce(
        DataFrame.union, (_collect_sorted_records(*pair) for pair in marts.items())
    )
    mart_exists = F.col("records").isNotNull()
    offset, page_size = _page_bounds(F.size("records"))
    return requests.join(broadcast_if_small(mart_records), "mart", "left").select(
        "request_id",
        F.when(mart_exists, HTTP_OK).otherwise(HTTP_NOT_FOUND).alias("status"),
        F.when(mart_exists, page_size).alias("row_count"),
        F.when(mart_exists, json_page(F.slice("records", offset + 1, page_size))).alias(
            "body"
        ),
    )


def _page_bounds(row_count: Column) -> tuple[Column, Column]:
    """Return a request's offset and page size, clamped to the mart's size to prevent overflow."""
    offset = F.least(F.greatest("skip_rows", F.lit(0)), row_count)
    limit = F.coalesce("limit_rows", F.lit(DEFAULT_PAGE_SIZE))
    remaining = row_count - offset
    page_size = F.when(limit < 0, remaining).otherwise(F.least(limit, remaining))
    return offset.cast("int"), page_size.cast("int")


def _collect_sorted_records(mart: Mart, df: DataFrame) -> DataFrame:
    record = F.struct("row_no", json_record(mart.columns).alias("text"))
    return mart.numbered(df).select(
        F.lit(mart.name).alias("mart"),
        F.sort_array(F.collect_list(record))["text"].alias("records"),
    )
