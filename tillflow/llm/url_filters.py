"""Point-in-time filtering of page captures against URL blocklists and allowlists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import utc_day
from tillflow.operators.lookups import join_lookup
from tillflow.sinks.parquet import materialize

# In ascending precedence, used to resolve entries with the same list, rule and day.
_ACTIONS = ["remove", "allow", "block"]

# Scheme, user and port are optional and ignored. The two groups are the host and the path.
_URL_PATTERN = (
    r"\A\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\\\s]*+)(?::[0-9]*+)?([^?#]*+)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build validity intervals from a log of ``list_name``, ``pattern``, ``action`` and ``dated``.

    A pattern is a host, which also matches its subdomains, with an optional path prefix. It is
    returned in canonical form as ``rule``. A ``block`` or ``allow`` entry is valid from the start
    of its UTC day (``valid_from``) until the same list changes the rule's action (``valid_to``,
    null for an open interval). A ``remove`` entry only closes an interval.

    Same-day precedence is ``block``, then ``allow``, then ``remove``. Duplicates have no effect.
    Entries without a host, a date or a known action are dropped, and a null name is treated as its
    own list. Entries are first deduplicated to one per day, which bounds each window partition.
    """
    precedence = F.array_position(F.lit(_ACTIONS), F.lower("action")).cast("int")
    parsed = entries.select(
        F.col("list_name").cast("string"),
        F.col("dated").try_cast("date").alias("valid_from"),
        precedence.alias("strictness"),
        *_parse_url("pattern"),
    )
    daily_actions = (
        parsed.filter("strictness > 0 AND valid_from IS NOT NULL AND size(labels) > 0")
        .groupBy(
            "list_name",
            _build_rule_key(F.col("labels"), F.col("segments")).alias("rule"),
            F.size("labels").alias("n_labels"),
            F.size("segments").alias("n_segments"),
            "valid_from",
        )
        .agg(F.element_at(F.lit(_ACTIONS), F.max("strictness")).alias("action"))
    )
    window = Window.partitionBy("list_name", "rule").orderBy("valid_from")
    changes = daily_actions.withColumn("was", F.lag("action").over(window)).filter(
        "NOT was <=> action"
    )
    intervals = changes.withColumn("valid_to", F.lead("valid_from").over(window))
    return intervals.filter("action <> 'remove'").drop("was")


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Return each capture's id, URL and timestamp with a ``blocked`` flag and the matched interval.

    Intervals from :func:`build_validity_intervals` that match the URL at fetch time are ranked by
    longest host, then longest path, then ``block`` over ``allow``, then most recent. The top
    match supplies ``list_name``, ``rule``, ``valid_from`` and ``valid_to``, all null if unmatched.

    Matching ignores the host's case and trailing dot, and the path's percent-encoding and empty
    segments. A null or hostless URL matches nothing. A capture with a null timestamp is evaluated
    against the lists' latest state. Rows are deduplicated by id, URL and timestamp, null ids are
    kept, other columns are dropped, and an empty list blocks nothing.
    """
    intervals = materialize(build_validity_intervals(entries), "periods")
    host_depths, path_depths = intervals.agg(
        *map(F.collect_set, ("n_labels", "n_segments"))
    ).first()
    capture_key = F.struct(
        F.col(id_column),
        F.col(url_column).cast("string").alias(url_column),
        F.col(time_column).cast("timestamp").alias(time_column),
    )
    keyed_captures = captures.select(capture_key.alias("capture"))

    # Explode each URL into its candidate rule keys so that the lookup is an equi-join.
    candidates = (
        keyed_captures.select("capture", *_parse_url(F.col("capture")[url_column]))
        .withColumn(
            "host_depth", F.explode(_filter_depths(host_depths, F.size("labels")))
        )
        .withColumn(
            "path_depth", F.explode(_filter_depths(path_depths, F.size("segments")))
        )
    )
    host_suffix = F.slice("labels", -F.col("host_depth"), F.col("host_depth"))
    rule_key = _build_rule_key(host_suffix, F.slice("segments", 1, F.col("path_depth")))
    fetch_date = utc_day(F.col("capture")[time_column])
    has_started = fetch_date.isNull() | (F.col("valid_from") <= fetch_date)
    matches = join_lookup(
        candidates.select("capture", rule_key.alias("rule")),
        intervals,
        "rule",
        how="inner",
    )
    matches = matches.filter(
        has_started & (F.isnull("valid_to") | (fetch_date < F.col("valid_to")))
    )

    rank_columns = (
        "n_labels",
        "n_segments",
        "action",
        "valid_from",
        "list_name",
        "rule",
        "valid_to",
    )
    matched_intervals = matches.select(
        "capture", F.struct(*rank_columns).alias("period")
    )
    grouped = keyed_captures.unionByName(
        matched_intervals, allowMissingColumns=True
    ).groupBy("capture")
    return grouped.agg(F.max("period").alias("period")).select(
        "capture.*",
        F.col("period.action").eqNullSafe("block").alias("blocked"),
        *(f"period.{name}" for name in ("list_name", "rule", "valid_from", "valid_to")),
    )


def _parse_url(url: Column | str) -> tuple[Column, Column]:
    """Parse a URL into host ``labels`` and path ``segments``."""
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    decoded_path = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return (
        F.array_remove(F.split(F.lower(host), r"\."), "").alias("labels"),
        F.array_remove(F.split(F.rtrim(F.coalesce(decoded_path, path)), "/"), "").alias(
            "segments"
        ),
    )


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _filter_depths(depths: list[int], max_depth: Column) -> Column:
    return F.filter(
        F.lit(sorted(depths)).cast("array<int>"), lambda depth: depth <= max_depth
    )
