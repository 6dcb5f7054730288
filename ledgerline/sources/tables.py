"""Table names, fixed schemas and the folder reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven transaction columns in landing-file order.
TX_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]
TX_INT_COLUMNS = {"step", "isFraud", "isFlaggedFraud"}
TX_DOUBLE_COLUMNS = {"amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"}

RAW_TX_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c in TX_INT_COLUMNS
                  else T.DoubleType() if c in TX_DOUBLE_COLUMNS else T.StringType())
    for c in TX_COLUMNS
])

ITEM_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])
ITEMS_TYPE = T.ArrayType(ITEM_TYPE)

ORDER_COLUMNS = ["id", "order_number", "items", "amount", "delivery_address", "status"]
ORDER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_number", T.StringType()),
    T.StructField("items", ITEMS_TYPE),
    T.StructField("amount", T.DoubleType()),
    T.StructField("delivery_address", T.StringType()),
    T.StructField("status", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("queue", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Status given to an order created without one: "new".
DEFAULT_STATUS = "новый"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_orders_json(spark: SparkSession, path: str) -> DataFrame:
    """Read order records stored as JSON lines into the typed order table.

    The schema is fixed (no inference pass over the data); records that do
    not fit it keep nulls in the fields that failed.
    """
    return spark.read.schema(ORDER_SCHEMA).option("mode", "PERMISSIVE").json(path)
