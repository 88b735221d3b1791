"""Groups of stores with similar daily rhythms, by k-means on their shares of orders per hour."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_text import nested_constant
from tillflow.functions.times import utc_hour
from tillflow.operators.lookups import with_store_clock
from tillflow.operators.ranking import top_places
from tillflow.session import cut_lineage

_HOURS = range(24)
# k-means can settle on a poor grouping, so several starts share the first passes and the best of
# them goes on alone.
_STARTS = 12
_SHARED_PASSES = 3
# Sums differ in their last bits with the order of adding. Cutting those off makes reruns agree.
_DECIMALS = 10

Centres = list[list[float]]


@dataclass(frozen=True, order=True)
class _Grouping:
    """Centres, and the sum of squared distances that they were moved to improve on."""

    cost: float
    centres: Centres


def hourly_profiles(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Each listed store's ``orders_count``, and as ``profile`` its share in each local hour."""
    counts = (
        with_store_clock(orders, stores, "inner")
        .groupBy("store_id", utc_hour("local_ts").alias("hour"))
        .agg(F.count("*").alias("orders"))
    )
    shares = ", ".join(
        f"sum(if(hour = {hour}, orders, 0)) / sum(orders)" for hour in _HOURS
    )
    return counts.groupBy("store_id").agg(
        F.sum("orders").alias("orders_count"),
        F.expr(f"array({shares})").alias("profile"),
    )


def demand_segments(
    orders: DataFrame, stores: DataFrame, segments: int = 4
) -> DataFrame:
    """Each store's ``segment`` and its ``distance`` from that segment's mean profile.

    Segments are numbered from 0 by their busiest hour, so morning trade comes before evening trade.
    """
    profiles = cut_lineage(hourly_profiles(orders, stores))
    centres = sorted(
        _fit_centres(profiles, segments), key=lambda c: (c.index(max(c)), c)
    )
    nearest = _nearest(nested_constant(centres, "array<array<double>>"))
    return profiles.withColumn("nearest", nearest).select(
        "store_id",
        "orders_count",
        "nearest.segment",
        F.sqrt("nearest.squared").alias("distance"),
    )


def _nearest(centres: Column) -> Column:
    def offer(centre: Column, segment: Column) -> Column:
        squares = F.zip_with(
            "profile", centre, lambda own, other: (own - other) * (own - other)
        )
        squared = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
        return F.struct(squared.alias("squared"), segment.alias("segment"))

    return F.array_min(F.transform(centres, offer))


def _fit_centres(profiles: DataFrame, segments: int) -> Centres:
    starts = _starting_centres(profiles, segments)
    if not starts:
        return []
    for _ in range(_SHARED_PASSES):
        groupings = _improve(profiles, starts)
        starts = [grouping.centres for grouping in groupings]
    seen: list[Centres] = []
    centres = min(groupings).centres
    while centres not in seen:
        seen.append(centres)
        centres = _improve(profiles, [centres])[0].centres
    return centres


def _starting_centres(profiles: DataFrame, segments: int) -> list[Centres]:
    """For each start, different profiles picked by a hash; fewer only if there aren't enough."""
    offers = (
        profiles.select("profile")
        .distinct()
        .select(
            "profile", F.explode(F.sequence(F.lit(1), F.lit(_STARTS))).alias("start")
        )
    )
    picked = top_places(offers, ["start"], [F.xxhash64("start", "profile")], segments)
    starts: dict[int, Centres] = defaultdict(list)
    for start, _, profile in sorted(
        picked.select("start", "place", "profile").collect()
    ):
        starts[start].append(profile)
    return list(starts.values())


def _improve(profiles: DataFrame, starts: list[Centres]) -> list[_Grouping]:
    """One k-means pass for all ``starts`` at once: each centre moves to the mean of its stores.

    A centre that has lost all its stores moves to the profile that is worst served.
    """
    all_centres = nested_constant(starts, "array<array<array<double>>>")
    means = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    summaries = (
        profiles.select("profile", F.posexplode(all_centres).alias("start", "centres"))
        .withColumn("nearest", _nearest(F.col("centres")))
        .groupBy("start", "nearest.segment")
        .agg(
            F.expr(f"array({means})").alias("mean"),
            F.sum("nearest.squared").alias("cost"),
            F.max(F.struct("nearest.squared", "profile")).alias("farthest"),
        )
        .collect()
    )
    groupings = []
    for start, centres in enumerate(starts):
        used = {row.segment: row for row in summaries if row.start == start}
        worst_served = max(row.farthest for row in used.values()).profile
        moved = (
            used[n].mean if n in used else worst_served for n in range(len(centres))
        )
        groupings.append(
            _Grouping(
                cost=round(sum(row.cost for row in used.values()), _DECIMALS),
                centres=[
                    [round(share, _DECIMALS) for share in centre] for centre in moved
                ],
            )
        )
    return groupings
