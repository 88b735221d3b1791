"""Validate models against NumPy reference solutions, held-out data and injected anomalies."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    parse_utc,
    create_df,
    parametrize_tables,
    order,
    collect_sorted_rows,
    query_rows,
)
from tillflow.models.demand import forecast_hourly_orders
from tillflow.models.incidents import detect_store_incidents
from tillflow.models.late_arrivals import backtest_lateness
from tillflow.models.missing_days import estimate_store_day_orders
from tillflow.models.segments import cluster_stores_by_demand
from tillflow.models.smoothing import smooth_daily_revenue
from tillflow.models.spikes import detect_revenue_spikes
from tillflow.plans.forecasts import queries
from tillflow.schemas import STORE
from tillflow.sources.tables import Tables

FIRST_DAY = parse_utc("2025-08-01 00:00")


def create_stores_df(spark, store_ids):
    return create_df(spark, [{"store_id": store_id} for store_id in store_ids], STORE)


@pytest.mark.parametrize(("equal_minutes", "spikes"), [(16, 0), (17, 1)])
def test_spike_threshold_excludes_exactly_four_standard_deviations(
    spark, equal_minutes, spikes
):
    orders = [order(f"10:{minute:02}:00", 0.07) for minute in range(equal_minutes)]
    assert (
        detect_revenue_spikes(
            create_df(spark, [*orders, order("10:59:00", 33.33)])
        ).count()
        == spikes
    )


def test_masked_spikes_are_detected_in_later_iterations(spark):
    totals = [1.0] * 50 + [100.0**power for power in range(1, 6)]
    orders = [order(f"10:{minute:02}:00", total) for minute, total in enumerate(totals)]
    spikes = collect_sorted_rows(
        detect_revenue_spikes(create_df(spark, orders)),
        "revenue",
        "round_no",
        "baseline_revenue",
    )
    assert spikes == [(100.0**power, 6 - power, 1.0) for power in range(1, 6)]


@pytest.mark.parametrize("weight", [0.3, 0.99])
def test_exponential_smoothing_matches_recurrence_over_long_history(spark, weight):
    rng = random.Random(1)
    revenues = [rng.randrange(-500, 90_000) / 100 for _ in range(3000)]
    days = [FIRST_DAY + timedelta(days=2 * i) for i in range(len(revenues))]
    expected, level = [], None
    for day, revenue in zip(days, revenues):
        previous_level = level
        level = revenue if level is None else weight * revenue + (1 - weight) * level
        expected.append(("north", day.date(), revenue, previous_level, level))
    assert_same_rows(
        smooth_daily_revenue(create_df(spark, map(order, days, revenues)), weight),
        expected,
    )


@parametrize_tables("typical", "sparse", "awkward")
def test_store_day_estimates_match_marginals_and_are_multiplicative(spark, tables_dir):
    daily_counts_sql = """
        SELECT store_id, event_date, count(*) FROM {{local_orders}} WHERE is_listed GROUP BY ALL
    """
    rows = collect_sorted_rows(queries.estimate_missing_store_days(spark, tables_dir))
    assert {row[:3] for row in rows if row[2]} == set(
        query_rows(tables_dir, daily_counts_sql)
    )
    for axis in (0, 1):
        residuals = Counter()
        for row in rows:
            residuals[row[axis]] += row[3] - row[2] if row[2] else 0
        assert max(map(abs, residuals.values())) < 1e-6
    estimates_by_store = defaultdict(dict)
    for store, day, _, estimate in rows:
        estimates_by_store[store][day] = estimate
    profiles_by_component = defaultdict(list)
    for estimates in estimates_by_store.values():
        profiles_by_component[tuple(estimates)].append(
            np.array(list(estimates.values())) / sum(estimates.values())
        )
    assert all(
        np.allclose(profiles, profiles[0])
        for profiles in profiles_by_component.values()
    )
    assert sum(map(len, profiles_by_component)) == len({row[1] for row in rows})


def test_store_days_are_estimated_only_within_connected_components(spark):
    chain_length = 12
    true_counts = {
        (f"s{n:02}", day): (n % 3 + 1) * (day % 2 + 1)
        for n in range(chain_length)
        for day in range(chain_length + 1)
    }
    edges = [(f"s{n:02}", n + step) for n in range(chain_length) for step in (0, 1)]
    chain_counts = {edge: true_counts[edge] for edge in edges}
    observed_counts = chain_counts | {("island", 99): 5}
    orders = [
        order(FIRST_DAY + timedelta(days=day), store_id=store)
        for (store, day), count in observed_counts.items()
        for _ in range(count)
    ]
    stores_df = create_stores_df(
        spark, {store for store, _ in observed_counts} | {"idle"}
    )
    expected = [
        (
            store,
            FIRST_DAY.date() + timedelta(days=day),
            observed_counts.get((store, day), 0),
            float(fitted),
        )
        for (store, day), fitted in (true_counts | observed_counts).items()
    ]
    assert_same_rows(
        estimate_store_day_orders(create_df(spark, orders), stores_df),
        expected,
        tolerance=1e-7,
    )


@parametrize_tables("large", "typical", "sparse", "awkward")
def test_store_clustering_converges(spark, tables_dir):
    hourly_counts_sql = """
        SELECT store_id, hour(local_ts), count(*) FROM {{local_orders}} WHERE is_listed GROUP BY ALL
    """
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for store, hour, count in query_rows(tables_dir, hourly_counts_sql):
        hourly_counts[store][hour] = count
    rows = collect_sorted_rows(queries.store_demand_segments(spark, tables_dir))
    stores, counts, segments, distances = map(np.array, zip(*rows))
    assert dict(zip(stores, counts)) == {
        store: row.sum() for store, row in hourly_counts.items()
    }
    assert set(segments) == {0, 1, 2, 3}

    profiles = np.array(
        [hourly_counts[store] / hourly_counts[store].sum() for store in stores]
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(stores)), segments], atol=1e-6
    )
    assert np.allclose(distances, centroid_distances.min(axis=1), atol=1e-6)
    if counts.sum() >= 5000:
        assert (distances**2).sum() <= 0.75 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_segments_are_independent_of_partitioning(spark, sparse):
    tables = Tables(spark, sparse)
    baseline, repartitioned = (
        collect_sorted_rows(cluster_stores_by_demand(orders_df, tables.stores()))
        for orders_df in (tables.orders(), tables.orders().repartition(5))
    )
    assert baseline == repartitioned


@pytest.mark.parametrize("rhythms", [2, 4])
def test_segment_count_matches_distinct_profile_count(spark, rhythms):
    hours = [0] * 30 + list(range(rhythms))
    orders = [
        order(f"{hour:02}:00:00", store_id=f"s{n:02}") for n, hour in enumerate(hours)
    ]
    stores_df = create_stores_df(spark, [row["store_id"] for row in orders])
    assert [
        row[2]
        for row in collect_sorted_rows(
            cluster_stores_by_demand(create_df(spark, orders), stores_df)
        )
    ] == hours


@pytest.mark.parametrize(
    ("tables_dir", "error_share"),
    [("typical", 1.0), ("large", 0.65)],
    indirect=["tables_dir"],
)
def test_forecast_beats_store_mean_baseline_on_held_out_week(
    spark, tables_dir, error_share
):
    store_means_sql = """
        SELECT store_id, count(*) / 600 FROM {{bronze}}
        WHERE event_date BETWEEN '2025-08-01' AND '2025-08-25' GROUP BY ALL
    """
    actuals_sql = """
        SELECT store_id, date_trunc('hour', event_ts), count(*) FROM {{local_orders}}
        WHERE is_listed AND event_date BETWEEN '2025-08-26' AND '2025-09-01' GROUP BY ALL
    """
    rows = collect_sorted_rows(queries.store_hourly_demand_forecast(spark, tables_dir))
    store_count = Tables(spark, tables_dir).stores().count()
    assert len({row[:2] for row in rows}) == len(rows) == 168 * store_count
    assert {row[:3] for row in rows if row[2]} == set(
        query_rows(tables_dir, actuals_sql)
    )

    mean_by_store = defaultdict(float, query_rows(tables_dir, store_means_sql))
    baseline, actual, forecast = np.array(
        [(mean_by_store[row[0]], *row[2:]) for row in rows]
    ).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() < error_share * (
        (baseline - actual) ** 2
    ).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def _generate_hourly_orders(store_id, num_days, get_hourly_count):
    hours = (
        FIRST_DAY + timedelta(days=d, hours=h)
        for d in range(num_days)
        for h in range(8, 18)
    )
    return [
        order(hour, store_id=store_id, order_id=f"{hour} {i}")
        for hour in hours
        for i in range(get_hourly_count())
    ]


def test_forecast_ignores_duplicates_and_orders_after_training_window(spark):
    base_orders = _generate_hourly_orders("north", 25, lambda: 3)
    duplicates = [base_orders[0]] * 5000
    future_orders = [order("2025-08-26 00:00")] * 500
    stores_df = create_stores_df(spark, ["north", "idle"])
    baseline, with_future_orders, with_duplicates = (
        collect_sorted_rows(
            forecast_hourly_orders(
                create_df(spark, rows), stores_df, queries.TRAINING_DAYS
            ),
            "store_id",
            "hour_start",
            "forecast_orders",
        )
        for rows in (base_orders, base_orders + future_orders, base_orders + duplicates)
    )
    assert baseline == with_future_orders
    assert sum(row[2] for row in with_duplicates) == pytest.approx(7 * 10 * 3, rel=0.05)
    assert {row[2] for row in baseline if row[0] == "idle"} == {0.0}


def test_detects_injected_incidents_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_orders = [
        row
        for store in ("north", "south")
        for row in _generate_hourly_orders(store, 28, lambda: rng.poisson(12))
    ]
    outage_hours = [parse_utc(f"2025-08-05 {hour}:00") for hour in (10, 11, 12)]
    crowd_hour = parse_utc("2025-08-12 09:00")
    faulty_till_hour = parse_utc("2025-08-19 15:00")
    orders = [order(crowd_hour)] * 40
    for row in base_orders:
        is_north_store = row["store_id"] == "north"
        if not (is_north_store and row["event_ts"] in outage_hours):
            factor = (
                100 if is_north_store and row["event_ts"] == faulty_till_hour else 1
            )
            orders.append(row | {"total_price": factor * 2.5 * int(rng.integers(1, 4))})
    stores_df = create_stores_df(spark, ["north", "south", "idle"])
    incidents_df = detect_store_incidents(create_df(spark, orders), stores_df)
    assert collect_sorted_rows(incidents_df, "store_id", "hour_start", "incident") == [
        *(("north", hour, "outage") for hour in outage_hours),
        ("north", crowd_hour, "crowd"),
        ("north", faulty_till_hour, "faulty_till"),
    ]


@pytest.mark.parametrize("moved_by", [timedelta(0), timedelta(days=365)])
def test_detects_crowd_incident_in_latest_hour_despite_clock_skew(spark, moved_by):
    latest_hour = parse_utc("2025-09-02 09:00")
    base_orders = [
        row
        for store in ("north", "south")
        for row in _generate_hourly_orders(store, 33, lambda: 12)
    ]
    rows = [row for row in base_orders if row["event_ts"] < latest_hour] + [
        order(latest_hour)
    ] * 500
    rows = [row | {"event_ts": row["event_ts"] + moved_by} for row in rows]
    rows += [order("2001-01-01 10:00"), order("2035-01-01 10:00")]
    incidents_df = detect_store_incidents(
        create_df(spark, rows), create_stores_df(spark, ["north", "south"])
    )
    assert collect_sorted_rows(incidents_df, "hour_start", "incident") == [
        (latest_hour + moved_by, "crowd")
    ]


def test_forecast_gives_full_weight_to_genuine_demand_spike(spark):
    base_orders = _generate_hourly_orders("north", 25, lambda: 3)
    spike_orders = [order("2025-08-12 09:00", order_id=str(i)) for i in range(750)]
    orders_df = create_df(spark, base_orders + spike_orders)
    stores_df = create_stores_df(spark, ["north"])
    forecast = collect_sorted_rows(
        forecast_hourly_orders(orders_df, stores_df, queries.TRAINING_DAYS),
        "forecast_orders",
    )
    assert np.sum(forecast) == pytest.approx(1500 * 7 / 25, rel=0.15)


@pytest.mark.parametrize("absurd", [1e17, 1e300])
def test_extreme_total_is_detected_as_spike(spark, absurd):
    orders = [order(f"10:{minute:02}:00") for minute in range(30)] + [
        order("10:59:00", absurd)
    ]
    assert_same_rows(
        detect_revenue_spikes(create_df(spark, orders)),
        [(parse_utc("10:59:00"), absurd, 1, 2.5)],
    )


def test_incidents_are_rare(spark, large):
    incident_counts = Counter(
        collect_sorted_rows(queries.store_incident_detection(spark, large), "incident")
    )
    store_hours = (
        Tables(spark, large).stores().count() * len(queries.COMPLETE_DAYS) * 24
    )
    assert set(incident_counts) == {("outage",), ("crowd",), ("faulty_till",)}
    assert incident_counts.total() < 0.02 * store_hours


@parametrize_tables("typical", "awkward")
def test_store_growth_matches_least_squares_fit(spark, tables_dir):
    daily_revenue_sql = """
        SELECT store_id, event_date - DATE '2025-08-01', coalesce(sum(amount), 0)::DOUBLE
        FROM {{bronze}} WHERE event_date BETWEEN '2025-08-01' AND '2025-09-01' GROUP BY ALL
    """
    revenues = defaultdict(lambda: np.zeros(32))
    for store, day, revenue in query_rows(tables_dir, daily_revenue_sql):
        revenues[store][day] = revenue
    design_matrix = np.column_stack([np.eye(7)[np.arange(32) % 7], np.arange(32)])
    expected = []
    for (store,) in query_rows(tables_dir, "SELECT store_id FROM stores"):
        coefficients = np.linalg.lstsq(design_matrix, revenues[store])[0]
        rmse = np.sqrt(np.mean((revenues[store] - design_matrix @ coefficients) ** 2))
        expected.append((store, revenues[store].mean(), coefficients[-1], rmse))
    assert_same_rows(queries.store_revenue_growth(spark, tables_dir), expected)


@parametrize_tables("typical", "awkward")
def test_price_elasticity_matches_weighted_least_squares_slope(spark, tables_dir):
    prices_sql = """
        SELECT product_id, event_date, unit_price FROM {{bronze}} JOIN products USING (product_id)
        WHERE unit_price > 0 AND event_ts IS NOT NULL
    """
    price_counts = defaultdict(lambda: defaultdict(Counter))
    orders_per_day = Counter()
    for product, day, price in query_rows(tables_dir, prices_sql):
        price_counts[product][day][price] += 1
        orders_per_day[day] += 1
    expected = []
    for (product,) in query_rows(tables_dir, "SELECT product_id FROM products"):
        counts_by_day = price_counts[product]
        modal_prices = [
            max((n, price) for price, n in counts.items())[1]
            for counts in counts_by_day.values()
        ]
        order_counts = np.array([counts.total() for counts in counts_by_day.values()])
        slope = None
        if len(set(modal_prices)) > 1:
            shares = order_counts / [orders_per_day[day] for day in counts_by_day]
            slope = np.polyfit(
                np.log(modal_prices), np.log(shares), 1, w=np.sqrt(order_counts)
            )[0]
        expected.append((product, len(counts_by_day), len(set(modal_prices)), slope))
    assert_same_rows(queries.product_price_response(spark, tables_dir), expected)


@parametrize_tables("typical", "large")
def test_lateness_is_predicted_for_held_out_messages(spark, tables_dir):
    held_out_sql = """
        SELECT msg_partition, msg_offset, broker_ts > event_ts + INTERVAL 5 MINUTE
        FROM {{timed}} WHERE broker_ts >= '2025-09-04'
    """
    rows = collect_sorted_rows(queries.late_arrival_model(spark, tables_dir))
    assert [row[:3] for row in rows] == sorted(query_rows(tables_dir, held_out_sql))
    is_late = np.array([row[2] for row in rows])
    probability = np.array([row[3] for row in rows])
    assert 0 <= probability.min() and probability.max() <= 1
    roc_auc = (
        np.sign(probability[is_late, None] - probability[~is_late]).mean() + 1
    ) / 2
    assert roc_auc >= 0.68
    assert probability.mean() == pytest.approx(is_late.mean(), abs=0.06)


def test_arrival_time_does_not_leak_into_lateness_score(spark, awkward):
    messages_df = Tables(spark, awkward).messages()
    cutoff = parse_utc("2025-09-04 00:00")
    arrival_ts = F.col("broker_ts")
    delayed_df = messages_df.withColumn(
        "broker_ts",
        F.when(arrival_ts < cutoff, arrival_ts).otherwise(
            F.lit(parse_utc("2026-01-01 00:00"))
        ),
    )
    scores = [
        collect_sorted_rows(backtest_lateness(df, cutoff).drop("is_late"))
        for df in (messages_df, delayed_df)
    ]
    assert scores[0] == scores[1]
    untrained_scores_df = backtest_lateness(messages_df, parse_utc("2000-01-01 00:00"))
    assert set(collect_sorted_rows(untrained_scores_df, "late_probability")) == {(0.5,)}
