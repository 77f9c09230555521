"""Parsing of raw JSON responses from the macro indicator service: ``[paging, [record, ...]]``."""

from pyspark.sql import DataFrame

from brinkwatch.functions.sql import is_in, literal
from brinkwatch.schemas import INDICATOR_CODES

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# The parser ignores trailing content, so the payload is wrapped in an array that must end with the payload's MD5 hash.
_WRAPPED_PAYLOAD = f"""from_json(concat('[', payload, ',["', md5(payload), '"]]'), 'array<array<string>>', {_STRICT_JSON_OPTIONS})"""
_IS_COMPLETE_DOCUMENT = "size(document) = 2 AND document[1] = array(md5(payload))"
_HAS_LIST = "get_json_object(payload, '$[1][0]') IS NOT NULL"

# A variant preserves the JSON type, whereas a double would accept a string as a number.
_RECORDS = (
    "from_json(get(document[0], 1), 'array<struct<date: string, value: variant>>')"
)
_HAS_VALUE = "r IS NULL OR (r.value IS NOT NULL AND NOT is_variant_null(r.value))"
_IS_VALID_RECORD = r"r.date RLIKE r'^\d{4}\z' AND schema_of_variant(r.value) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"


def map_indicator_codes(df: DataFrame) -> DataFrame:
    """Filter to rows whose ``indicator_code`` maps to a macro feature, and add the feature name as ``indicator``."""
    when_clauses = " ".join(
        f"WHEN {literal(code)} THEN '{name}'" for name, code in INDICATOR_CODES.items()
    )
    filtered_df = df.where(
        is_in("indicator_code", map(literal, INDICATOR_CODES.values()))
    )
    return filtered_df.selectExpr(
        "*", f"CASE indicator_code {when_clauses} END AS indicator"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``payload`` and replace it with ``outcome`` and ``readings`` columns.

    The outcome is ``no_payload``, ``http_error``, ``unreadable`` or ``ok``. A response is ``ok`` if it has at least one
    non-null value, and every such value is numeric and has a four-digit year. ``readings`` holds those
    ``(year, value)`` pairs and is null for any other outcome.
    """
    passthrough_columns = [
        column for column in responses.columns if column != "payload"
    ]
    outcome_expr = f"""CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN size(records) > 0 AND forall(records, r -> {_IS_VALID_RECORD}) THEN 'ok'
        ELSE 'unreadable' END"""
    readings_expr = (
        "transform(records, r -> struct(int(r.date) AS year, double(r.value) AS value))"
    )
    records_with_values = f"filter({_RECORDS}, r -> {_HAS_VALUE})"
    records_expr = f"transform(array({_WRAPPED_PAYLOAD}), document -> IF({_IS_COMPLETE_DOCUMENT} AND {_HAS_LIST}, {records_with_values}, NULL))"
    # The explode blocks predicate pushdown of downstream filters, which would parse the payload a second time.
    return (
        responses.selectExpr("*", f"explode({records_expr}) AS records")
        .selectExpr(*passthrough_columns, "records", f"{outcome_expr} AS outcome")
        .selectExpr(
            *passthrough_columns,
            "outcome",
            f"IF(outcome = 'ok', {readings_expr}, NULL) AS readings",
        )
    )
