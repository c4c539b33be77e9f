"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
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

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns in order."""
    base_fields = base.fields if base else []
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


RAW_SALES = columns(
    sale_id=BIGINT,
    store_id=BIGINT,
    item_id=BIGINT,
    quantity=INT,
    unit_price=DOUBLE,
    discount_pct=DOUBLE,
    sale_ts=TIMESTAMP,
    customer_email=STRING,
    received_ts=TIMESTAMP,
)

STORES = columns(store_id=BIGINT, store_name=STRING, city=STRING, region=STRING)

SALE_CORRECTIONS = columns(
    correction_id=BIGINT,
    change_type=STRING,
    changed_ts=TIMESTAMP,
    sale_id=BIGINT,
    store_id=BIGINT,
    item_id=BIGINT,
    quantity=INT,
    unit_price=DOUBLE,
    discount_pct=DOUBLE,
    sale_ts=TIMESTAMP,
    customer_email=STRING,
)

# The TPC-DS store_sales table, with monetary columns as doubles.
STORE_SALES = columns(
    ss_sold_date_sk=BIGINT,
    ss_sold_time_sk=BIGINT,
    ss_item_sk=BIGINT,
    ss_customer_sk=BIGINT,
    ss_cdemo_sk=BIGINT,
    ss_hdemo_sk=BIGINT,
    ss_addr_sk=BIGINT,
    ss_store_sk=BIGINT,
    ss_promo_sk=BIGINT,
    ss_ticket_number=BIGINT,
    ss_quantity=INT,
    ss_wholesale_cost=DOUBLE,
    ss_list_price=DOUBLE,
    ss_sales_price=DOUBLE,
    ss_ext_discount_amt=DOUBLE,
    ss_ext_sales_price=DOUBLE,
    ss_ext_wholesale_cost=DOUBLE,
    ss_ext_list_price=DOUBLE,
    ss_ext_tax=DOUBLE,
    ss_coupon_amt=DOUBLE,
    ss_net_paid=DOUBLE,
    ss_net_paid_inc_tax=DOUBLE,
    ss_net_profit=DOUBLE,
)

STORE_ORDERS = columns(
    order_id=BIGINT,
    store_id=BIGINT,
    region=STRING,
    category=STRING,
    price=DOUBLE,
    qty=INT,
    order_date=STRING,
    is_promo=BOOLEAN,
)

BENCH_TRIALS = columns(
    trial_id=BIGINT,
    run_id=BIGINT,
    file_format=STRING,
    codec=STRING,
    row_count=BIGINT,
    size_bytes=BIGINT,
    file_count=BIGINT,
    write_s=DOUBLE,
    read_s=DOUBLE,
    agg_s=ArrayType(DOUBLE),
)

LAKE_OBJECTS = columns(object_key=STRING, size_bytes=BIGINT, modified_ts=TIMESTAMP)

TABLE_FILES = columns(
    file_path=STRING,
    table_name=STRING,
    file_format=STRING,
    record_count=BIGINT,
    file_size_in_bytes=BIGINT,
)

INPUTS = {
    "raw_sales": RAW_SALES,
    "stores": STORES,
    "sale_corrections": SALE_CORRECTIONS,
    "store_sales": STORE_SALES,
    "store_orders": STORE_ORDERS,
    "bench_trials": BENCH_TRIALS,
    "lake_objects": LAKE_OBJECTS,
    "table_files": TABLE_FILES,
}
