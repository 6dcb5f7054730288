"""Order store read jobs over ``shop_orders`` and ``order_requests`` of a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import order_audits
from ledgerline.operators import orders as ops
from ledgerline.session import work_path
from ledgerline.sources.tables import DEFAULT_STATUS, read_table

#: Columns of the order table in its first layout, before orders had a status.
FIRST_LAYOUT_DDL = "id BIGINT, order_number STRING, items STRING, amount DOUBLE, delivery_address STRING"


def shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def order_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_requests")


def parse_order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_order_snapshot(shop_orders(spark, folder))


def order_listing(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_listing(shop_orders(spark, folder))


def format_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return ops.format_order_items(shop_orders(spark, folder))


def order_total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_total_quantity(shop_orders(spark, folder))


def legacy_item_names(spark: SparkSession, folder: str) -> DataFrame:
    return ops.legacy_item_names(shop_orders(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_totals(shop_orders(spark, folder))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return ops.orders_by_status(shop_orders(spark, folder))


def order_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_dashboard(shop_orders(spark, folder))


def page_orders(spark: SparkSession, folder: str) -> DataFrame:
    return ops.page_orders(shop_orders(spark, folder))


def orders_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return ops.orders_by_id(shop_orders(spark, folder), order_requests(spark, folder))


def orders_by_number(spark: SparkSession, folder: str) -> DataFrame:
    return ops.orders_by_number(shop_orders(spark, folder), order_requests(spark, folder))


def missing_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ops.missing_order_ids(shop_orders(spark, folder), order_requests(spark, folder))


def items_sold_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return ops.items_sold_by_name(shop_orders(spark, folder))


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return ops.revenue_by_status(shop_orders(spark, folder))


def requests_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ops.requests_per_hour(order_requests(spark, folder))


def order_number_check(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_number_check(shop_orders(spark, folder), order_requests(spark, folder))


def append_item(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with one more unit of a sample product, as the add button does."""
    return ops.append_item(shop_orders(spark, folder), "USB hub", 1)


def remove_item_at(spark: SparkSession, folder: str) -> DataFrame:
    return ops.remove_item_at(shop_orders(spark, folder), 0)


def items_json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return ops.items_json_round_trip(shop_orders(spark, folder))


def split_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_item_lines(order_requests(spark, folder))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_status_transitions(read_table(spark, folder, "queue_messages"))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return order_audits.order_history(parse_order_snapshot(spark, folder), order_requests(spark, folder))


def order_event_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return order_audits.order_event_reconciliation(shop_orders(spark, folder), read_table(spark, folder, "queue_messages"))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return order_audits.items_bought_together(shop_orders(spark, folder))


def add_status_column_default(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrade a catalog table of the first layout: orders stored without a status then read as new."""
    database = f"orders_first_layout_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_path(spark, database)}'")
    table = f"{database}.orders"
    spark.sql(f"CREATE TABLE {table} ({FIRST_LAYOUT_DDL}) USING parquet")
    shop_orders(spark, folder).drop("status").write.insertInto(table)
    return ops.add_column_default(spark, table, "status", "STRING", DEFAULT_STATUS).select("id", "status")


ADD_STATUS_COLUMN_DEFAULT_SQL = "SELECT id, 'новый' AS status FROM shop_orders"


def daily_item_demand(spark: SparkSession, folder: str) -> DataFrame:
    return order_audits.daily_item_demand(parse_order_snapshot(spark, folder), order_requests(spark, folder))
