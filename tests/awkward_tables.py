"""Small edge-case tables with ties, nulls, duplicates and timestamps at or near boundaries.

All data is synthetic, including the deliberately malformed messages and gold files.
"""

import random
from datetime import timedelta

from tests.support import parse_utc, make_message, order

STORES = [
    ("north", "Aville", "Europe/Berlin"),
    ("south", "Aville", "Australia/Adelaide"),
    ("east", "Béville", "Asia/Kathmandu"),
    ("west", None, "America/Chicago"),
    ("café", "Béville", None),
    ("offset", "Cville", "+05:00"),
    ("shouting", "Cville", "EUROPE/BERLIN"),
    ("idle", "Dville", "Nowhere/Land"),
]
PRODUCTS = [
    ("tea", 2.5),
    ("crème", 4.15),
    ("syrup", 0.07),
    ("water", 0.0),
    ("unsold", 9.99),
]

_STORE_ID_CHOICES = (
    ["north"] * 6 + [row[0] for row in STORES[:-1]] + ["NORTH", "café", "", None]
)
_PRODUCT_ID_CHOICES = [row[0] for row in PRODUCTS[:-1]] * 3 + [
    'a "b",\nc',
    "～",
    "\U0001f375",
    "",
    None,
]
_STEP = timedelta(minutes=5)
_TIMESTAMP_JITTER = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 999, 30_000_000)
]
_BRONZE_TIMESTAMPS = [
    "1969-12-31 23:50",
    "2001-01-01 00:00",
    "2024-12-31 23:45",
    "2025-03-30 00:45",
    "2025-07-31 23:45",
    *(f"2025-08-{day:02} 23:45" for day in (1, 2, 8, 9, 16, 25, 26, 31)),
    "2025-09-01 11:45",
    "2025-09-01 23:45",
    "2025-09-02 11:45",
    "2025-10-04 16:15",
    "2035-08-14 00:00",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"[]",
    b"till offline",
    b"\xff\xfe",
    b'[{"order_id": "in a list"}]',
    b'{"order_id": "cut',
    b'{"order_id": "trailed"} and more',
    b'{"order_id": "\xff"}',
    b'{"order_id": "closed early", "total_price": 9}],"x":[1',
]
_MISTYPED_FIELDS = [
    {"quantity": 1.0},
    {"quantity": True},
    {"quantity": 3_000_000_000},
    {"total_price": "4.15"},
    {"unit_price": {"amount": 1}},
    {"event_time": "2025-02-30T00:00:00Z"},
    {"Quantity": 2, "till": {"quantity": 40}, "tags": ["a"], 'odd: "name': "true"},
    {"note": 'long "quoted" text: "x", ' * 1500},
]


def _generate_order(rng, event_time):
    unit_price = rng.choice([2.5, 2.5, 2.5, 4.15, 4.15, 0.07, 0.0, None])
    quantity = rng.choice([1, 1, 1, 2, 3, 0, -1, None] * 6 + [400])
    total = (
        None
        if None in (unit_price, quantity)
        else round(unit_price * quantity, 2) + 0.0
    )
    return order(
        None if rng.random() < 0.03 else event_time + rng.choice(_TIMESTAMP_JITTER),
        order_id=rng.choice(
            [f"o{rng.randrange(900)}"] * 9 + ["hot", "hot", "Hot", "", None]
        ),
        store_id=rng.choice(_STORE_ID_CHOICES),
        product_id=rng.choice(_PRODUCT_ID_CHOICES),
        unit_price=unit_price,
        quantity=quantity,
        total_price=rng.choice([total] * 9 + [None, 1.1]),
    )


def _generate_bronze_orders(rng):
    rows = [
        _generate_order(
            rng, parse_utc(rng.choice(_BRONZE_TIMESTAMPS)) + _STEP * rng.randrange(8)
        )
        for _ in range(1200)
    ]
    daily_times = ["2025-06-01 08:00", "2025-06-02 08:00", "2025-06-03 08:00:00.000001"]
    null_price_rows = [
        order(time, None, order_id=time, store_id="east") for time in daily_times
    ]
    outliers = [
        order(
            "1582-10-10 12:00", order_id="between the calendars", store_id="unlisted"
        ),
        order("2025-07-04 12:00", 99_999_999.99, order_id="most", quantity=2**31 - 1),
        order("2025-07-04 12:00", order_id="nul \0", quantity=2**31 - 1),
    ]
    return (
        rows
        + rows[:40]
        + [rows[0]] * 300
        + null_price_rows
        + outliers
        + [dict.fromkeys(order())] * 3
    )


def _generate_messages(rng):
    offsets = {0: 60, 1: 5_000_000_000, 7: 0}
    rows = []
    for _ in range(900):
        start = parse_utc(
            rng.choice(["2025-09-02 22:00", "2025-09-03 22:00", "2025-09-04 11:00"])
        )
        arrival = start + _STEP * rng.randrange(38)
        delay = timedelta(
            minutes=rng.choice([0, 0, 0, 0, 1, 5, 6, 10, 11, 16, 61, 1441, 9000])
        )
        value = _generate_order(rng, arrival - delay)
        key = (value["store_id"] or "").encode()
        if rng.random() < 0.1:
            value = rng.choice(
                _MALFORMED_PAYLOADS
                + [value | override for override in _MISTYPED_FIELDS]
            )
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 20 + [2, 3, 64, 200])
        key = rng.choice([key] * 9 + [None, b"\xff"])
        rows.append(make_message(value, offsets[partition], arrival, partition, key))
    # Simulate a till clock reset: one event on the first day and one arriving too late for silver.
    reset_order = order(order_id="reset", event_time="1970-01-01T00:00:05+03:00")
    return rows + [
        make_message(reset_order, n, f"2025-09-0{n} 22:00", partition=3) for n in (2, 3)
    ]


def _generate_clock_skew_messages(rng):
    skews = [
        timedelta(seconds=seconds) for seconds in (0, 60, 60.000001, 7200, 10**8)
    ] * 6
    arrivals = [parse_utc(f"2025-09-0{rng.randint(2, 4)} 22:00") for _ in skews]
    return [
        make_message(order(arrival + skew), offset, arrival, partition=9)
        for offset, (arrival, skew) in enumerate(zip(arrivals, skews))
    ]


def _generate_pending_orders(rng):
    return [
        {
            "order_id": f"p{i}",
            "store_id": rng.choice(_STORE_ID_CHOICES),
            "product_id": rng.choice(_PRODUCT_ID_CHOICES),
            "quantity": rng.choice([1, 2, 3, 0, -1, 700, None]),
            "ordered_at": parse_utc(
                rng.choice(["2025-09-03 00:00", "2025-10-05 02:30", "1969-12-31"])
            )
            + rng.choice([*_TIMESTAMP_JITTER, timedelta(milliseconds=120)]),
        }
        for i in range(200)
    ]


def _generate_gold_files():
    header = "date,orders_count,revenue_usd\n"
    text_by_path = {
        "2024-01-01/part-0.csv": header + "2024-01-01,5,10.100000000000001\n",
        "2024-01-01_copy/part-0.csv": header + "2024-01-01,5,\n2024-01-01,,3.5\n",
        "2024-01-02/part-0.csv": header.replace("\n", "\r\n")
        + "2024-01-02,many,1.0E7\r\n",
        "2024-01-02/_SUCCESS": "",
        "2024-01-02/_temporary/0/part-0.csv": header + "2024-01-02,9,9.0\n",
        "2024-01-03/part-0.csv": header,
        "2024-01-04/part-0.csv": "",
        "2024-01-05/part-0.csv": header
        + "\n2024-01-05,7,lots\n2024-02-30,1,1.0\n2024-1-6,1,1.0",
        "2024-01-07/PART-0.csv": header + "2024-01-07,1,1.0\n",
        "2024-01-08/part-0.csv.bak": header + "2024-01-08,1,1.0\n",
        "2024-01-09/part-0.csv": header + "2024-01-10,2",
        "2025-06-01/part-0.csv": header + "2025-06-01,1,2.5\n",
        "yesterday/part-0.csv": header + "yesterday,0,\n",
    }
    return [
        {
            "file_path": f"data/gold/daily_key_metrics_{path}",
            "modified_at": parse_utc("2025-07-01 00:00"),
            "file_text": text,
        }
        for path, text in text_by_path.items()
    ]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "bronze_orders": _generate_bronze_orders(rng),
        "order_messages": _generate_messages(rng),
        "pending_orders": _generate_pending_orders(rng),
        "fast_clock_messages": _generate_clock_skew_messages(rng),
        "gold_files": _generate_gold_files(),
        "stores": [dict(zip(("store_id", "city", "time_zone"), row)) for row in STORES],
        "products": [dict(zip(("product_id", "price"), row)) for row in PRODUCTS],
    }
