"""Declared schemas: the nested event export and the mart tables.

Reads always pass a schema, so nothing is inferred: `event_date` shard values stay
text (inference would turn ``20201101`` into an integer) and mart CSV exports come
back with the mart's own types.
"""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
EVENT_PARAM = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
DEVICE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("browser", T.StringType()),
    ]
)
TRAFFIC_SOURCE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
ECOMMERCE = T.StructType(
    [
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("shipping_value", T.DoubleType()),
        T.StructField("tax_value", T.DoubleType()),
        T.StructField("unique_items", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
    ]
)
ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_brand", T.StringType()),
        T.StructField("item_variant", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("item_revenue", T.DoubleType()),
    ]
)

# The full nested export, one row per tracked event.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("device", DEVICE),
        T.StructField("traffic_source", TRAFFIC_SOURCE),
        T.StructField("ecommerce", ECOMMERCE),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("platform", T.StringType()),
        T.StructField("stream_id", T.StringType()),
    ]
)

# The narrow projection the flat-event marts need. Catalyst prunes struct fields by
# itself, but not fields used inside the parameter-array lambda, so the scan for flat
# events asks Parquet for just these leaves.
FLAT_READ_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField(
            "event_params",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.StructType([T.StructField("int_value", T.LongType())])),
                    ]
                )
            ),
        ),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("device", T.StructType([T.StructField("category", T.StringType())])),
        T.StructField(
            "traffic_source",
            T.StructType([T.StructField("medium", T.StringType()), T.StructField("source", T.StringType())]),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("transaction_id", T.StringType()),
                ]
            ),
        ),
    ]
)

# What the item-category drill-down reads: no product names or other long texts.
ITEM_READ_SCHEMA = T.StructType(
    [FLAT_READ_SCHEMA[name] for name in ("event_date", "event_name", "event_params", "user_pseudo_id")]
    + [T.StructField("items", T.ArrayType(T.StructType([f for f in ITEM.fields if f.name in ("item_category", "quantity", "item_revenue")])))]
)

COUNT_MEASURES = ["sessions", "users", "purchasers", "purchase_sessions", "orders"]
RATIO_MEASURES = ["session_cvr", "user_cvr", "aov", "revenue_per_session"]
KPI_MEASURES = COUNT_MEASURES + ["revenue"] + RATIO_MEASURES


def _kpi_fields():
    return [T.StructField(c, T.LongType()) for c in COUNT_MEASURES] + [
        T.StructField(c, T.DoubleType()) for c in ["revenue"] + RATIO_MEASURES
    ]


DAILY_KPI_SCHEMA = T.StructType([T.StructField("date", T.DateType())] + _kpi_fields())
MONTHLY_KPI_SCHEMA = T.StructType([T.StructField("month", T.DateType())] + _kpi_fields())
