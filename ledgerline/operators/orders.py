"""Order store reads: typed snapshot, list view, dashboard totals, lookups.

``orders`` is the stored snapshot ``id, order_number, items (JSON text),
amount, delivery_address, status``. ``requests`` is the write-request log
``seq, received_at, method, order_id, body``; repeated deliveries share a
``seq`` and are identical, so every use takes one row per ``seq``.

Batched lookups are semi/anti joins against the distinct request keys: the
key side is deduplicated before the join, and the planner broadcasts it only
when adaptive execution measures it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import items as it
from ledgerline.sources.tables import DEFAULT_STATUS, ORDER_COLUMNS

STORED_COLUMNS = ORDER_COLUMNS


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq`` (repeated deliveries are identical copies)."""
    return requests.dropDuplicates(["seq"])


def parse_order_snapshot(orders: DataFrame) -> DataFrame:
    """The snapshot with typed nested items."""
    return orders.select("id", "order_number", it.parse_items(F.col("items")).alias("items"),
                         "amount", "delivery_address", "status")


def order_listing(orders: DataFrame) -> DataFrame:
    """List view: readable items and total quantity next to the stored fields."""
    typed = parse_order_snapshot(orders)
    return typed.select("id", "order_number", it.format_items(F.col("items")).alias("items_text"),
                        it.total_quantity(F.col("items")).alias("total_quantity"),
                        "amount", "delivery_address", "status")


def format_order_items(orders: DataFrame) -> DataFrame:
    return parse_order_snapshot(orders).select("id", it.format_items(F.col("items")).alias("items_text"))


def order_total_quantity(orders: DataFrame) -> DataFrame:
    return parse_order_snapshot(orders).select("id", it.total_quantity(F.col("items")).alias("total_quantity"))


def legacy_item_names(orders: DataFrame) -> DataFrame:
    """Orders still stored as a plain list of names, with the names joined."""
    return (orders.select("id", it.legacy_item_names(F.col("items")).alias("item_names"))
            .filter(F.col("item_names").isNotNull()))


def order_totals(orders: DataFrame) -> DataFrame:
    """Whole-table totals: orders, revenue (cancelled included), units."""
    typed = parse_order_snapshot(orders)
    return typed.agg(F.count(F.lit(1)).alias("total_orders"),
                     F.sum("amount").alias("total_revenue"),
                     F.sum(it.total_quantity(F.col("items"))).cast("bigint").alias("total_items_sold"))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per stored status, most first, then by status."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("status").asc_nulls_first()))


ORDERS_BY_STATUS_SQL = """
SELECT status, count(*) AS order_count FROM shop_orders GROUP BY status
ORDER BY order_count DESC, status NULLS FIRST
"""


def order_dashboard(orders: DataFrame) -> DataFrame:
    """One row: order count, revenue as money text, units sold, counts per status.

    A two-level aggregate: counts and sums per status first, then the totals
    and the per-status list over those grouped rows, whose number is the
    number of distinct statuses. The list is sorted like ``orders_by_status``.
    """
    typed = parse_order_snapshot(orders)
    per_status = typed.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("_revenue"),
        F.sum(it.total_quantity(F.col("items"))).alias("_units"))
    rolled = per_status.agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("_total_revenue"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("total_items_sold"),
        F.collect_list(F.struct(F.col("status"), F.col("order_count"))).alias("_sc"))
    ordered = F.array_sort("_sc", lambda a, b: F.when(a["order_count"] > b["order_count"], -1)
                           .when(a["order_count"] < b["order_count"], 1)
                           .when(a["status"] < b["status"], -1)
                           .when(a["status"] > b["status"], 1).otherwise(0))
    return rolled.select("total_orders", it.format_money(F.col("_total_revenue")).alias("revenue_text"),
                         "total_items_sold", ordered.alias("status_counts"))


def page_orders(orders: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """Positions ``skip + 1 .. skip + limit`` in id order, stored columns."""
    return orders.select(*STORED_COLUMNS).orderBy("id").offset(skip).limit(limit)


PAGE_ORDERS_SQL = """
SELECT id, order_number, items, amount, delivery_address, status FROM shop_orders
ORDER BY id LIMIT 100 OFFSET 0
"""


def _target_ids(requests: DataFrame) -> DataFrame:
    return (requests.filter(F.col("method").isin("PUT", "DELETE") & F.col("order_id").isNotNull())
            .select(F.col("order_id").alias("id")).distinct())


def orders_by_id(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored orders targeted by update or delete requests, each once."""
    return orders.select(*STORED_COLUMNS).join(_target_ids(requests), "id", "left_semi")


ORDERS_BY_ID_SQL = """
SELECT id, order_number, items, amount, delivery_address, status FROM shop_orders
WHERE id IN (SELECT order_id FROM order_requests WHERE method IN ('PUT', 'DELETE') AND order_id IS NOT NULL)
"""


def _body_string_field(body: str, field: str):
    v = F.try_parse_json(F.col(body))
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    fv = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(is_obj & (F.schema_of_variant(fv) == "STRING"), F.try_variant_get(fv, "$", "string"))


def requested_numbers(requests: DataFrame) -> DataFrame:
    """Distinct string ``order_number`` values of create requests."""
    return (requests.filter(F.col("method") == "POST")
            .select(_body_string_field("body", "order_number").alias("order_number"))
            .filter(F.col("order_number").isNotNull()).distinct())


def orders_by_number(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored orders whose number equals, exactly, one named by a create request."""
    return orders.select(*STORED_COLUMNS).join(requested_numbers(requests), "order_number", "left_semi") \
        .select(*STORED_COLUMNS)


def missing_order_ids(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Ids named by update/delete requests that match no stored order, with counts."""
    named = (distinct_requests(requests)
             .filter(F.col("method").isin("PUT", "DELETE") & F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("requests")))
    return named.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti")


MISSING_ORDER_IDS_SQL = """
WITH r AS (SELECT DISTINCT seq, method, order_id FROM order_requests)
SELECT order_id, count(*) AS requests FROM r
WHERE method IN ('PUT', 'DELETE') AND order_id IS NOT NULL
  AND order_id NOT IN (SELECT id FROM shop_orders)
GROUP BY order_id
"""


def items_sold_by_name(orders: DataFrame) -> DataFrame:
    """Units and number of orders per item name exactly as stored."""
    exploded = parse_order_snapshot(orders).select("id", F.explode("items").alias("item"))
    return exploded.groupBy(F.col("item.name").alias("name")).agg(
        F.sum(F.col("item.quantity")).cast("bigint").alias("units"),
        F.countDistinct("id").alias("orders"))


def revenue_by_status(orders: DataFrame) -> DataFrame:
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"),
                                        F.sum("amount").alias("revenue"))


REVENUE_BY_STATUS_SQL = """
SELECT status, count(*) AS order_count, sum(amount) AS revenue FROM shop_orders GROUP BY status
"""


def requests_per_hour(requests: DataFrame) -> DataFrame:
    """Write requests per (UTC hour, method), one per ``seq``.

    The hour is cut from epoch seconds, so it is the UTC hour whatever the
    session time zone.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("received_at")) / 3600) * 3600)
    return (distinct_requests(requests)
            .groupBy(hour.alias("hour"), "method")
            .agg(F.count(F.lit(1)).alias("requests")))


REQUESTS_PER_HOUR_SQL = """
WITH r AS (SELECT DISTINCT seq, received_at, method FROM order_requests)
SELECT date_trunc('hour', received_at) AS hour, method, count(*) AS requests FROM r GROUP BY 1, 2
"""


def order_number_check(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Every distinct order number in the store or in a request body, checked
    against the letters-and-digits rule."""
    from_bodies = (requests.select(_body_string_field("body", "order_number").alias("order_number"))
                   .filter(F.col("order_number").isNotNull()))
    numbers = orders.select("order_number").union(from_bodies).distinct()
    return numbers.select("order_number", it.is_valid_order_number(F.col("order_number")).alias("is_valid"))


def append_item(orders: DataFrame, name: str, quantity: int = 1) -> DataFrame:
    return parse_order_snapshot(orders).select("id", it.add_item(F.col("items"), name, quantity).alias("items"))


def remove_item_at(orders: DataFrame, index: int = 0) -> DataFrame:
    return parse_order_snapshot(orders).select("id", it.remove_item(F.col("items"), index).alias("items"))


def items_json_round_trip(orders: DataFrame) -> DataFrame:
    typed = parse_order_snapshot(orders)
    return typed.select("id", "items", it.items_to_json(F.col("items")).alias("items_json"))


def split_item_lines(requests: DataFrame) -> DataFrame:
    """Create requests whose ``items`` is a JSON string, split into item names."""
    posts = distinct_requests(requests).filter(F.col("method") == "POST")
    text = _body_string_field("body", "items")
    return (posts.select("seq", text.alias("_text")).filter(F.col("_text").isNotNull())
            .select("seq", it.split_item_lines(F.col("_text")).alias("item_names")))


def add_column_default(spark, table: str, column: str, column_type: str, default: str) -> DataFrame:
    """Add ``column`` to a catalog table so existing rows read ``default``."""
    literal = default.replace("'", "''")
    spark.sql(f"ALTER TABLE {table} ADD COLUMN {column} {column_type} DEFAULT '{literal}'")
    return spark.table(table)


def with_default_status(orders: DataFrame) -> DataFrame:
    """A frame from before the status column, read with the default status."""
    if "status" in orders.columns:
        return orders
    return orders.withColumn("status", F.lit(DEFAULT_STATUS))


# SQL statements of the item-based reads. The typed item list, in DuckDB:
# objects give (name, quantity), strings give (string, 1), order kept.
_TYPED_ORDERS_SQL = """
WITH typed AS (
  SELECT id, order_number, amount, delivery_address, status,
         list_transform(CAST(json_extract(items, '$[*]') AS JSON[]),
           lambda e: CASE WHEN json_type(e) = 'OBJECT'
                     THEN {'name': json_extract_string(e, '$.name'),
                           'quantity': CAST(json_extract(e, '$.quantity') AS INTEGER)}
                     ELSE {'name': json_extract_string(e, '$'), 'quantity': 1} END) AS items
  FROM shop_orders)
"""

PARSE_ORDER_SNAPSHOT_SQL = _TYPED_ORDERS_SQL + """
SELECT id, order_number, items, amount, delivery_address, status FROM typed
"""

ORDER_LISTING_SQL = _TYPED_ORDERS_SQL + """
SELECT id, order_number,
       coalesce(array_to_string(list_transform(items, lambda x: x.name || ' (' || x.quantity || ')'), ', '), '')
         AS items_text,
       CAST(coalesce(list_sum(list_transform(items, lambda x: x.quantity)), 0) AS BIGINT) AS total_quantity,
       amount, delivery_address, status
FROM typed
"""

FORMAT_ORDER_ITEMS_SQL = _TYPED_ORDERS_SQL + """
SELECT id, coalesce(array_to_string(list_transform(items, lambda x: x.name || ' (' || x.quantity || ')'), ', '), '')
         AS items_text
FROM typed
"""

ORDER_TOTAL_QUANTITY_SQL = _TYPED_ORDERS_SQL + """
SELECT id, CAST(coalesce(list_sum(list_transform(items, lambda x: x.quantity)), 0) AS BIGINT) AS total_quantity
FROM typed
"""

ORDER_TOTALS_SQL = _TYPED_ORDERS_SQL + """
SELECT count(*) AS total_orders, sum(amount) AS total_revenue,
       CAST(sum(coalesce(list_sum(list_transform(items, lambda x: x.quantity)), 0)) AS BIGINT) AS total_items_sold
FROM typed
"""

LEGACY_ITEM_NAMES_SQL = """
WITH e AS (SELECT id, CAST(json_extract(items, '$[*]') AS JSON[]) AS els FROM shop_orders)
SELECT id, array_to_string(list_transform(els, lambda x: json_extract_string(x, '$')), ', ') AS item_names
FROM e
WHERE len(els) > 0 AND len(list_filter(els, lambda x: json_type(x) <> 'VARCHAR')) = 0
"""

ITEMS_SOLD_BY_NAME_SQL = _TYPED_ORDERS_SQL + """
, ex AS (SELECT id, unnest(items) AS item FROM typed)
SELECT item.name AS name, CAST(sum(item.quantity) AS BIGINT) AS units, count(DISTINCT id) AS orders
FROM ex GROUP BY item.name
"""

REMOVE_ITEM_AT_SQL = _TYPED_ORDERS_SQL + """
SELECT id, list_concat(items[1:0], items[2:]) AS items FROM typed
"""

APPEND_ITEM_SQL = _TYPED_ORDERS_SQL + """
SELECT id, list_append(items, {'name': 'USB hub', 'quantity': 1}) AS items FROM typed
"""

ORDERS_BY_NUMBER_SQL = """
SELECT id, order_number, items, amount, delivery_address, status FROM shop_orders
WHERE order_number IN (
  SELECT json_extract_string(body, '$.order_number') FROM order_requests
  WHERE method = 'POST' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.order_number') = 'VARCHAR')
"""

ORDER_NUMBER_CHECK_SQL = """
WITH n AS (
  SELECT order_number FROM shop_orders
  UNION
  SELECT json_extract_string(body, '$.order_number') FROM order_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.order_number') = 'VARCHAR')
SELECT order_number,
       coalesce(regexp_full_match(translate(order_number, '-_', ''), '[\\p{L}\\p{N}]+'), false) AS is_valid
FROM n
"""


ORDER_EVENTS = "order-events"


def status_events(messages: DataFrame) -> DataFrame:
    """``status_changed`` events of the order event queue with an integer
    ``order_id`` and a string ``status``: ``seq, published_at, order_id, status``."""
    v = F.try_parse_json(F.col("payload"))
    oid = F.try_variant_get(v, "$.order_id", "variant")
    status = F.try_variant_get(v, "$.status", "variant")
    ok = (F.schema_of_variant(v).startswith("OBJECT")
          & (F.try_variant_get(v, "$.event", "string") == "status_changed")
          & F.schema_of_variant(oid).isin("TINYINT", "SMALLINT", "INT", "BIGINT")
          & (F.schema_of_variant(status) == "STRING"))
    return (messages.filter(F.col("queue") == ORDER_EVENTS)
            .select("seq", "published_at", F.when(ok, F.try_variant_get(oid, "$", "bigint")).alias("order_id"),
                    F.try_variant_get(status, "$", "string").alias("status"), ok.alias("_ok"))
            .filter(F.coalesce("_ok", F.lit(False))).drop("_ok"))


def order_status_transitions(messages: DataFrame) -> DataFrame:
    """How often each status follows each other status for the same order,
    from the order event queue in ``seq`` order (an audit of the workflow)."""
    from ledgerline.operators.ordered import previous_in_group

    events = status_events(messages.dropDuplicates(["seq"])).select("order_id", "seq", "status")
    paired = previous_in_group(events, "order_id", "seq", "status", "from_status")
    return (paired.filter(F.col("from_status").isNotNull())
            .groupBy("from_status", F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH e AS (
  SELECT DISTINCT seq, payload FROM queue_messages
  WHERE queue = 'order-events' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_extract_string(payload, '$.event') = 'status_changed'
    AND json_type(payload, '$.order_id') IN ('BIGINT', 'UBIGINT')
    AND json_type(payload, '$.status') = 'VARCHAR'),
s AS (
  SELECT CAST(json_extract(payload, '$.order_id') AS BIGINT) AS order_id, seq,
         json_extract_string(payload, '$.status') AS status FROM e),
p AS (SELECT status, lag(status) OVER (PARTITION BY order_id ORDER BY seq) AS from_status FROM s)
SELECT from_status, status AS to_status, count(*) AS transitions FROM p
WHERE from_status IS NOT NULL GROUP BY 1, 2
"""
