"""Column names, types and default labels shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export columns as stored in the bronze history, in export order.
EXPORT_COLUMNS = [
    "order_no",
    "store_name",
    "store_id",
    "date_serial",
    "delivery_fee",
    "items_value",
    "platform_incentive",
    "store_incentive",
    "payment",
    "cancel_reason",
    "delivery_type",
    "sales_channel",
]

# Header names of an export file, in the same order as EXPORT_COLUMNS.
EXPORT_HEADERS = [
    "ORDER NO",
    "STORE",
    "STORE ID",
    "DATE",
    "DELIVERY FEE",
    "ITEMS VALUE",
    "PLATFORM INCENTIVE",
    "STORE INCENTIVE",
    "PAYMENT",
    "CANCEL REASON",
    "DELIVERY TYPE",
    "SALES CHANNEL",
]

BRONZE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

# Raw export column -> silver column name.
SILVER_NAMES = {
    "order_no": "order_id",
    "store_name": "store_name",
    "store_id": "store_id",
    "date_serial": "sale_date",
    "delivery_fee": "delivery_fee",
    "items_value": "items_amount",
    "platform_incentive": "platform_incentive",
    "store_incentive": "store_incentive",
    "payment": "payment_method",
    "cancel_reason": "cancel_reason",
    "delivery_type": "delivery_type",
    "sales_channel": "sales_channel",
}

SILVER_COLUMNS = [SILVER_NAMES[c] for c in EXPORT_COLUMNS]
MONEY_COLUMNS = ["delivery_fee", "items_amount", "platform_incentive", "store_incentive"]
PARSED_COLUMNS = ["order_id", "store_id", "sale_date"] + MONEY_COLUMNS
MONEY_TYPE = T.DecimalType(10, 2)

# Grain of the gold table: every silver label except the money columns, untrimmed.
GOLD_KEYS = [
    "store_name",
    "store_id",
    "payment_method",
    "cancel_reason",
    "delivery_type",
    "sales_channel",
    "sale_date",
    "order_id",
]

# What tells orders apart in gold.
ORDER_KEY = ["store_id", "sale_date", "order_id"]

GOLD_COLUMNS = [
    "order_id",
    "store_alias",
    "store_id",
    "region",
    "sale_date",
    "revenue",
    "discount",
    "net_revenue",
    "category",
    "cancel_reason",
]

# Default labels, as the reports show them (Portuguese, like the exports).
NO_PAYMENT = "Não Informado"  # payment method missing
NOT_CANCELLED = "Sem Cancelamento"  # order was not cancelled
UNKNOWN_REGION = "Estado não identificado"  # store id with no region rule
NO_CATEGORY = "Não Categoria"  # alias containing no category keyword

# Text that a store name must contain (case-sensitively) to belong to the reported brand.
BRAND = "Lumar"

# Spreadsheet day serials count days from this date (serial 0).
SERIAL_EPOCH = "1899-12-30"

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
    ]
    + [T.StructField(c, MONEY_TYPE) for c in MONEY_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in ("payment_method", "cancel_reason", "delivery_type", "sales_channel")]
)
