"""Strict line-level validation of the zone CSV.

Spark's CSV reader tolerates unescaped quotes and pads short lines. Every trip is joined to this
lookup, so lines without exactly four well-formed fields are rejected rather than repaired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.schema import ZONE_SCHEMA, ZONE_TEXT_COLUMNS

# A field is either quoted, with embedded quotes doubled, or contains no commas or quotes.
# Possessive quantifiers prevent backtracking, keeping matching linear on very long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_VALID_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(ZONE_SCHEMA)) + r"\z"
_BLANK_LINE_PATTERN = r"\A *\z"
_HEADER_PATTERN = r"\A(?i)locationid\z"
_ID_PATTERN = r"\A[0-9]{1,18}\z"


def classify_zone_lines(lines: DataFrame) -> DataFrame:
    """Assign a ``status`` to each (``line_no``, ``line_text``) row and parse valid zone records.

    Blank lines and headers are ``skipped``. Malformed lines and invalid IDs are ``rejected``. The
    first line for each ID is ``loaded``. Later duplicates are marked ``repeated``, since they would
    duplicate trips in the join.
    """
    id_text = _extract_field(1)
    has_valid_id = id_text.rlike(_ID_PATTERN)
    text_columns = (
        F.when(has_valid_id, F.nullif(_extract_field(position), F.lit(""))).alias(name)
        for position, name in enumerate(ZONE_TEXT_COLUMNS, start=2)
    )
    parsed = lines.select(
        "line_no",
        "line_text",
        (
            F.col("line_text").rlike(_BLANK_LINE_PATTERN)
            | id_text.rlike(_HEADER_PATTERN)
        ).alias("is_filler"),
        F.when(has_valid_id, id_text).cast("long").alias("locationid"),
        *text_columns,
    )
    first_occurrences = parsed.groupBy("locationid").agg(
        F.min("line_no").alias("first_line")
    )
    status = (
        F.when(F.col("is_filler"), "skipped")
        .when(F.col("locationid").isNull(), "rejected")
        .when(F.col("line_no") > F.col("first_line"), "repeated")
        .otherwise("loaded")
    )
    return parsed.join(first_occurrences, "locationid", "left").select(
        "line_no", status.alias("status"), *ZONE_SCHEMA.names, "line_text"
    )


def _extract_field(position: int) -> Column:
    """Return the unquoted field at 1-based ``position``, or ``""`` if the line is malformed."""
    raw_field = F.regexp_extract("line_text", _VALID_LINE_PATTERN, position)
    return F.replace(
        F.regexp_replace(raw_field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
