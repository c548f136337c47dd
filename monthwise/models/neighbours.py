"""Approximate nearest-neighbour search for each market's most correlated peers, linear in the number of markets.

Each pair is correlated over its own overlapping months, so a market cannot be represented by a single vector.
Instead, each market is hashed with signed random projections (Charikar, 2002), once for every distinct year span
in the data that it mostly covers. It is also hashed for every short sliding window of its months, because the best
neighbour often has minimal overlap. The calendar bounds the number of spans and windows. Sorting a span by hash
groups similar markets, and splitting it into fixed-size buckets bounds the task size even when hashes are skewed.
Correlations within a bucket are exact.

If a market gets too few neighbours, the search expands progressively over the markets whose spans overlap its own,
until it has enough or the candidates are exhausted.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from monthwise.models.solvers.similarity import (
    find_most_correlated_rows,
    paired_correlations,
    projection_hashes,
)
from monthwise.operators.long_series import LongSeries
from monthwise.operators.skew import spread
from monthwise.storage.folder import materialize

BUCKET_SIZE = 256
MIN_COVERAGE = 0.7
# Stride of the sliding windows in months. Each window is also this much longer than the minimum overlap.
SPAN_STEP = 2
EXPANSION_FACTOR = 4
PAIR_COLUMNS = ("market_id", "other_market_id", "n_months", "correlation")
PAIR_SCHEMA = (
    "market_id bigint, other_market_id bigint, n_months bigint, correlation double"
)


def find_nearest_markets(
    packed: DataFrame,
    count: int,
    min_months: int,
    bucket_size: int = BUCKET_SIZE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return up to ``count`` neighbours per market, with ``peer_rank``, ``n_months`` and the exact ``correlation``.

    ``packed`` has a ``first_month`` and ``values`` per ``market_id``. Neighbours share at least ``min_months``
    non-null months, over which neither is constant. A market gets fewer neighbours only if no more exist.
    ``min_coverage`` is the fraction of a span that a market must cover to be hashed for it. Lowering it or
    raising ``bucket_size`` improves recall at a higher cost.
    """
    has_min_months = size(array_compact("values")) >= min_months
    eligible = packed.filter(
        has_min_months & (array_min("values") < array_max("values"))
    )
    start = col("first_month") - 1
    end = col("first_month") - 1 + size("values")
    span = struct(
        (12 * floor(start / 12)).alias("start"), (12 * ceil(end / 12)).alias("stop")
    )
    markets = materialize(
        eligible.select("market_id", "first_month", "values", span.alias("span"))
    )

    buckets = _assign_buckets(
        _hash_spans(markets, min_months, min_coverage), bucket_size
    )
    members = buckets.join(
        _with_search_roles(markets, seeks=True, offers=True), "market_id"
    )
    neighbours = materialize(
        _rank_pairs(
            _find_candidate_pairs(members, ["bucket"], count, min_months), count
        )
    )
    return _expand_search(neighbours, markets, count, min_months, bucket_size)


def _with_search_roles(markets: DataFrame, seeks: bool, offers: bool) -> DataFrame:
    """Flag the markets as queries (``seeks``) and/or candidate neighbours (``offers``) within a bucket."""
    return markets.withColumns({"seeks": lit(seeks), "offers": lit(offers)})


def _hash_spans(markets: DataFrame, min_months: int, min_coverage: float) -> DataFrame:
    """Compute each market's ``hash`` for every ``span`` of months it sufficiently covers, including its own."""
    spans = {tuple(row["span"]) for row in markets.select("span").distinct().collect()}
    starts = {
        start
        for first, end in spans
        for start in range(first, end - min_months + 1, SPAN_STEP)
    }
    windows = {(start, start + min_months + SPAN_STEP) for start in starts}

    def hash_markets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series_start = batch["first_month"].to_numpy() - 1
            months = (
                series_start,
                series_start + batch["values"].value_lengths().to_numpy(),
            )
            years = [bound.to_numpy() for bound in batch["span"].flatten()]
            for start, stop in spans | windows:
                is_span = (start, stop) in spans
                (first, end), min_overlap = (
                    (years, min_coverage * (stop - start))
                    if is_span
                    else (months, min_months)
                )
                eligible = batch.filter(
                    np.minimum(end, stop) - np.maximum(first, start) >= min_overlap
                )
                hashes = projection_hashes(
                    _align_to_calendar(eligible, np.arange(start, stop) + 1),
                    seed=(start, stop),
                )
                span = pa.repeat({"start": start, "stop": stop}, len(hashes))
                yield pa.record_batch(
                    {"market_id": eligible["market_id"], "span": span, "hash": hashes}
                )

    return markets.mapInArrow(
        hash_markets,
        "market_id bigint, span struct<start: bigint, stop: bigint>, hash bigint",
    )


def _assign_buckets(hashed: DataFrame, bucket_size: int) -> DataFrame:
    """Assign each row a ``bucket``, made up of its span and a zero-based bucket ``number`` in hash order."""
    sort_keys = hashed.select("span.*", struct("hash", "market_id").alias("place"))
    n_buckets = ceil(col("n_rows") / bucket_size)
    bucket_number = floor((col("row_no") - 1) * n_buckets / col("n_rows")).alias(
        "number"
    )
    numbered = LongSeries.cut(sort_keys, ["start", "stop"], "place").numbered()
    return numbered.select(
        "place.market_id", struct("start", "stop", bucket_number).alias("bucket")
    )


def _expand_search(
    neighbours: DataFrame,
    markets: DataFrame,
    count: int,
    min_months: int,
    bucket_size: int,
) -> DataFrame:
    """Search progressively more buckets of each overlapping span for markets that have too few neighbours."""

    def filter_incomplete(df: DataFrame) -> DataFrame:
        return df.join(
            neighbours.filter(col("peer_rank") == count), "market_id", "left_anti"
        )

    if filter_incomplete(markets).isEmpty():
        return neighbours
    buckets = _assign_buckets(
        markets.withColumn("hash", xxhash64("market_id")), bucket_size
    )
    bucketed = materialize(markets.join(buckets, "market_id"))
    bucket_range = range(1)
    while True:
        queries = materialize(filter_incomplete(bucketed))
        candidates = bucketed.filter(
            col("bucket.number").between(bucket_range.start, bucket_range.stop - 1)
        )
        if queries.isEmpty() or candidates.isEmpty():
            return neighbours
        pairs = _find_candidate_pairs(
            _overlapping_buckets(queries, candidates, min_months),
            ["own", "other"],
            count,
            min_months,
        )
        neighbours = materialize(
            _rank_pairs(neighbours.select(*PAIR_COLUMNS).unionByName(pairs), count)
        )
        bucket_range = range(bucket_range.stop, EXPANSION_FACTOR * bucket_range.stop)


def _overlapping_buckets(
    seekers: DataFrame, offers: DataFrame, min_months: int
) -> DataFrame:
    """Return the members of each query (``own``) and candidate (``other``) bucket pair with enough overlap."""

    def explode_bucket_years(markets: DataFrame, name: str) -> DataFrame:
        months = struct(
            F.min("first_month").alias("first"),
            F.max(expr("first_month + size(values)")).alias("end"),
        )
        buckets = markets.groupBy(col("bucket").alias(name)).agg(
            months.alias(f"{name}_months")
        )
        return buckets.withColumn(
            "year", explode(sequence(f"{name}.start", col(f"{name}.stop") - 1, lit(12)))
        )

    overlap = least("own_months.end", "other_months.end") - greatest(
        "own_months.first", "other_months.first"
    )
    joined = explode_bucket_years(seekers, "own").join(
        explode_bucket_years(offers, "other"), "year"
    )
    deduplicated = joined.filter(col("year") == greatest("own.start", "other.start"))
    pairs = materialize(
        deduplicated.filter(overlap >= min_months).select("own", "other")
    )
    queries = (
        _with_search_roles(seekers, seeks=True, offers=False)
        .withColumnRenamed("bucket", "own")
        .join(pairs, "own")
    )
    candidates = (
        _with_search_roles(offers, seeks=False, offers=True)
        .withColumnRenamed("bucket", "other")
        .join(pairs, "other")
    )
    return queries.unionByName(candidates)


def _find_candidate_pairs(
    members: DataFrame, bucket_cols: Sequence[str], count: int, min_months: int
) -> DataFrame:
    """Find each query market's top ``count`` neighbours within each of its buckets."""

    def search_bucket(table: pa.Table) -> pa.Table:
        (markets,) = table.sort_by("market_id").combine_chunks().to_batches()
        ids, is_query, is_candidate = (
            np.asarray(markets[name]) for name in ("market_id", "seeks", "offers")
        )
        values = _align_to_calendar(markets)
        left, right = find_most_correlated_rows(
            values,
            np.outer(is_query, is_candidate) & (ids[:, None] != ids),
            count,
            min_months,
        )
        return pa.table(
            [ids[left], ids[right], *paired_correlations(values[left], values[right])],
            PAIR_COLUMNS,
        )

    return (
        spread(members, bucket_cols)
        .groupBy(*bucket_cols)
        .applyInArrow(search_bucket, PAIR_SCHEMA)
    )


def _rank_pairs(pairs: DataFrame, count: int) -> DataFrame:
    distinct = pairs.groupBy(*PAIR_COLUMNS[:-1]).agg(
        F.max("correlation").alias("correlation")
    )
    rank = row_number().over(
        Window.partitionBy("market_id").orderBy(desc("correlation"), "other_market_id")
    )
    return distinct.select(
        "market_id", rank.alias("peer_rank"), *PAIR_COLUMNS[1:]
    ).filter(col("peer_rank") <= count)


def _align_to_calendar(
    markets: pa.RecordBatch, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Build a market-by-month matrix over a sorted calendar, which defaults to all months that have a value."""
    lengths = markets["values"].value_lengths().to_numpy()
    values = np.asarray(markets["values"].flatten())
    row = np.arange(len(lengths)).repeat(lengths)
    month = (
        np.arange(len(row))
        + (markets["first_month"].to_numpy() - (lengths.cumsum() - lengths))[row]
    )
    if calendar is None:
        calendar = np.unique(month[np.isfinite(values)])
    in_calendar = np.isin(month, calendar)
    matrix = np.full((len(lengths), len(calendar)), np.nan)
    matrix[row[in_calendar], calendar.searchsorted(month[in_calendar])] = values[
        in_calendar
    ]
    return matrix
