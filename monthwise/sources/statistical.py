"""Flatten and validate nested JSON responses (SDMX compact data) from the statistics service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    isnull,
    lit,
    max_by,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from monthwise.functions.parsing import parse_decimal, parse_period, with_parsed_column

HTTP_OK = 200
MIN_OBSERVATIONS = 12

# JSON paths to a response's series, a series' observations, and an observation's period and value.
SERIES_PATH = ".CompactData.DataSet.Series"
OBSERVATIONS_PATH = "$.Obs"
PERIOD_PATH = "$['@TIME_PERIOD']"
VALUE_PATH = "$['@OBS_VALUE']"

ALLOW_DUPLICATE_KEYS_CONFIG = "spark.sql.variant.allowDuplicateKeys"


def validate_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's body with its valid ``observations`` and a validation ``verdict``.

    The verdict is 'accepted', or the first of 'http_error', 'bad_structure', 'no_records' and 'too_short'
    that applies. Observations without a valid period or a finite value are skipped. No shuffle is required.

    For duplicate JSON keys, the last value is kept. Spark only supports this through a session-level config.
    """
    responses.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONFIG, True)
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    parsed = with_parsed_column(
        responses,
        "_body",
        _parse_json_with_sentinel(when(is_http_ok, col("body_json"))),
    )
    is_fully_parsed = try_variant_get("_body", "$[1]", "string") == _end_sentinel(
        col("body_json")
    )
    series = _extract_as_array(
        when(is_fully_parsed, col("_body")), f"$[0]{SERIES_PATH}"
    )
    with_series = parsed.withColumn("_series", series)
    flattened = with_parsed_column(
        with_series, "observations", _extract_valid_observations(col("_series"))
    )
    n_valid = size("observations")
    verdict = (
        when(~is_http_ok, "http_error")
        .when(isnull("_series"), "bad_structure")
        .when(n_valid == 0, "no_records")
        .when(n_valid < MIN_OBSERVATIONS, "too_short")
        .otherwise("accepted")
    )
    return flattened.select(
        "response_id",
        "source_code",
        "fetched_at",
        verdict.alias("verdict"),
        "observations",
    )


def best_responses(checked: DataFrame) -> DataFrame:
    """Return the latest accepted response per ``source_code``, or else the latest rejected one for diagnostics."""
    precedence = struct(col("verdict") == "accepted", "fetched_at", "response_id")
    response = struct("response_id", "fetched_at", "verdict", "observations")
    best = checked.groupBy("source_code").agg(
        max_by(response, precedence).alias("best")
    )
    return best.select("source_code", "best.*")


def _parse_json_with_sentinel(text: Column) -> Column:
    """Parse ``[text, sentinel]`` to detect trailing content after the JSON value, which Spark otherwise ignores."""
    return try_parse_json(
        concat(lit("["), text, lit(',"'), _end_sentinel(text), lit('"]'))
    )


def _end_sentinel(text: Column) -> Column:
    """Return the text's hash as its sentinel, since a fixed sentinel could appear at the end of the text itself."""
    return xxhash64(text).cast("string")


def _extract_as_array(parent: Column, path: str) -> Column:
    """Extract the array at ``path``, wrapping a single object in an array. Return null for anything else."""
    is_object = try_variant_get(parent, path, "map<string, variant>").isNotNull()
    singleton_array = when(is_object, array(try_variant_get(parent, path, "variant")))
    return coalesce(try_variant_get(parent, path, "array<variant>"), singleton_array)


def _extract_valid_observations(series: Column) -> Column:
    def extract_fields(entry: Column) -> Column:
        period, value = (
            try_variant_get(entry, path, "string") for path in (PERIOD_PATH, VALUE_PATH)
        )
        return struct(period.alias("period"), value.alias("value"))

    def parse_fields(raw: Column) -> Column:
        return struct(
            parse_period(raw.period).alias("obs_date"),
            parse_decimal(raw.value).alias("obs_value"),
        )

    obs_arrays = transform(
        coalesce(series, array()), lambda x: _extract_as_array(x, OBSERVATIONS_PATH)
    )
    observations = transform(
        transform(flatten(array_compact(obs_arrays)), extract_fields), parse_fields
    )
    return F.filter(
        observations, lambda obs: obs.obs_date.isNotNull() & obs.obs_value.isNotNull()
    )
