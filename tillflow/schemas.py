"""Schemas for the order topic, the bronze, silver and gold layers, and the reference tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Concatenate the schemas in ``parts`` and append ``columns`` as nullable fields."""
    base_fields = [field for schema in parts for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


EMPTY_SCHEMA = build_schema()

# Fields of an order's JSON payload, in serialization order.
ORDER = build_schema(
    order_id=StringType(),
    store_id=StringType(),
    product_id=StringType(),
    unit_price=DoubleType(),
    quantity=IntegerType(),
    total_price=DoubleType(),
    event_time=StringType(),
)

PENDING_ORDER = build_schema(
    order_id=StringType(),
    store_id=StringType(),
    product_id=StringType(),
    quantity=IntegerType(),
    ordered_at=TimestampType(),
)

POSITION = build_schema(msg_partition=LongType(), msg_offset=LongType())
# These columns, in this order, form the sort key for message arrival order.
ARRIVAL = build_schema(build_schema(broker_ts=TimestampType()), POSITION)
MESSAGE = build_schema(ARRIVAL, msg_key=BinaryType(), msg_value=BinaryType())

BRONZE = build_schema(ORDER, event_ts=TimestampType())
BRONZE_BY_DAY = build_schema(BRONZE, event_date=DateType())
MINUTE_METRICS = build_schema(
    minute_start=TimestampType(), minute_end=TimestampType(), revenue=DoubleType()
)
_DAILY_METRICS = build_schema(orders_count=LongType(), revenue_usd=DoubleType())
GOLD = build_schema(build_schema(date=StringType()), _DAILY_METRICS)
DAILY_KPIS = build_schema(build_schema(date=DateType()), _DAILY_METRICS)
FILE_LISTING = build_schema(
    file_path=StringType(), modified_at=TimestampType(), file_text=StringType()
)

STORE = build_schema(store_id=StringType(), city=StringType(), time_zone=StringType())
PRODUCT = build_schema(product_id=StringType(), price=DoubleType())
