"""Order audits: every version of an order, its status against the event queue, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws
from ledgerline.operators.order_changes import ORDER_FIELDS, apply_typed_changes, high_water_mark, typed_changes
from ledgerline.operators.ordered import global_row_number
from ledgerline.operators.orders import parse_order_snapshot, status_events
from ledgerline.session import pin

#: Product names of one order that are paired in one step; longer orders are cut into blocks of this size.
NAMES_AT_ONCE = 100


def order_history(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Every version that each order went through while ``requests`` were applied to typed ``orders``.

    ``from_seq`` is null for a stored order's first version, ``to_seq`` for versions that
    still hold. The batch engine says which requests were accepted. Each order's accepted
    requests then carry the latest value of every field forward; a request that changes
    no value starts no version. Orders without requests are taken over as they are.
    """
    mark = high_water_mark(orders).first()["hwm"]
    changes = pin(typed_changes(requests))
    _, rejects, _ = apply_typed_changes(orders, changes, hwm=mark)
    accepted = pin(changes.join(rejects.select("seq"), "seq", "left_anti"))
    created = global_row_number(accepted.where("method = 'POST'").select("seq"), "seq", "id", start=mark + 1)
    requested = accepted.join(created, "seq", "left").withColumn("id", F.coalesce("id", "order_id"))
    named = accepted.where("order_id IS NOT NULL").select(F.col("order_id").alias("id")).distinct()
    stored = orders.select("id", F.lit(None).cast("long").alias("seq"), F.lit("STORED").alias("method"),
                           F.array(*map(F.lit, ORDER_FIELDS)).alias("set_fields"), *ORDER_FIELDS)
    events = stored.join(named, "id", "left_semi").unionByName(requested.select(stored.columns))

    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("seq"))
    latest = F.struct(*[F.last(F.when(F.array_contains("set_fields", name), F.struct(F.col(name).alias("value"))), ignorenulls=True)
                        .over(in_order)["value"].alias(name) for name in ORDER_FIELDS])
    states = events.select("id", "seq", "method", latest.alias("state"))
    changed = (F.col("method") != "PUT") | ~F.col("state").eqNullSafe(F.lag("state").over(in_order))
    starts = states.withColumn("changed", changed).where("changed")
    versions = (starts.withColumn("version", F.row_number().over(in_order)).withColumn("to_seq", F.lead("seq").over(in_order))
                .where("method != 'DELETE'").select("id", "version", F.col("seq").alias("from_seq"), "to_seq", "state.*"))
    untouched = orders.join(named, "id", "left_anti").select(
        "id", F.lit(1).alias("version"), F.lit(None).cast("long").alias("from_seq"), F.lit(None).cast("long").alias("to_seq"), *ORDER_FIELDS)
    return untouched.unionByName(versions)


def order_event_reconciliation(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored status against the latest status event of each order that either side knows.

    ``outcome`` is ``same``, ``differs``, ``no_event`` or ``not_stored``.
    """
    events = (status_events(messages).groupBy("order_id").agg(F.max(F.struct("seq", "status")).alias("_last"))
              .select("order_id", F.col("_last.status").alias("event_status"), F.col("_last.seq").alias("last_seq")))
    stored = orders.select(F.col("id").alias("order_id"), F.col("status").alias("store_status"), F.lit(True).alias("_stored"))
    outcome = (F.when(F.col("last_seq").isNull(), "no_event").when(F.col("_stored").isNull(), "not_stored")
               .when(F.col("store_status") == F.col("event_status"), "same").otherwise("differs"))
    return (stored.join(events, "order_id", "full")
            .select("order_id", "store_status", "event_status", "last_seq", outcome.alias("outcome")))


ORDER_EVENT_RECONCILIATION_SQL = """
WITH v AS (
  SELECT DISTINCT seq, payload FROM queue_messages
  WHERE queue = 'order-events' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_extract_string(payload, '$.event') = 'status_changed'
    AND json_type(payload, '$.order_id') IN ('BIGINT', 'UBIGINT') AND json_type(payload, '$.status') = 'VARCHAR'),
e AS (
  SELECT CAST(json_extract(payload, '$.order_id') AS BIGINT) AS order_id, max(seq) AS last_seq,
         arg_max(json_extract_string(payload, '$.status'), seq) AS event_status FROM v GROUP BY 1)
SELECT coalesce(o.id, e.order_id) AS order_id, o.status AS store_status, e.event_status, e.last_seq,
       CASE WHEN e.last_seq IS NULL THEN 'no_event' WHEN o.id IS NULL THEN 'not_stored'
            WHEN o.status = e.event_status THEN 'same' ELSE 'differs' END AS outcome
FROM shop_orders o FULL JOIN e ON o.id = e.order_id
"""


def items_bought_together(orders: DataFrame, names_at_once: int = NAMES_AT_ONCE) -> DataFrame:
    """Pairs of products held by the same orders, with ``lift``: how much more often than chance would have it.

    ``orders`` is the stored snapshot. The sorted names of an order are cut into blocks,
    and each two blocks are paired by a task of their own choosing, so one very long order
    is shared among tasks. Most orders are a single block and aren't moved.
    """
    names = F.array_sort(F.array_distinct(F.transform("items", lambda item: strip_ws(item["name"]))))
    baskets = parse_order_snapshot(orders).select(F.filter(names, lambda name: name != "").alias("names"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("names") - 1) / names_at_once).cast("int")),
                         lambda i: F.slice("names", i * names_at_once + 1, names_at_once))
    cut = baskets.where(F.size("names") > 1).select(blocks.alias("blocks"))
    tasks = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short = cut.where(F.size("blocks") == 1).select(F.col("blocks")[0].alias("a"), F.col("blocks")[0].alias("b"))
    long = (cut.where(F.size("blocks") > 1).select("blocks", F.posexplode("blocks").alias("place", "a"))
            .select("a", F.explode(F.slice("blocks", F.col("place") + 1, F.size("blocks"))).alias("b")).repartition(tasks))
    pairs = (short.union(long).select(F.explode("a").alias("item_a"), "b").select("item_a", F.explode("b").alias("item_b"))
             .where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")))
    held = baskets.select(F.explode("names").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("held"))
    total = orders.count()
    return (pairs.join(held.select(F.col("item").alias("item_a"), F.col("held").alias("held_a")), "item_a")
            .join(held.select(F.col("item").alias("item_b"), F.col("held").alias("held_b")), "item_b")
            .select("item_a", "item_b", "orders",
                    (F.col("orders").cast("double") * total / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift")))


def daily_item_demand(orders: DataFrame, requests: DataFrame, days: int = 7) -> DataFrame:
    """Units of every product ordered on each day, with the mean over that day and the ``days`` - 1 before it.

    Counts the create requests that the batch engine accepts for typed ``orders``, on the
    UTC day they were received. Every product has a row for each day from the first to the
    last with an accepted request; the mean leaves out days before the first.
    """
    changes = pin(typed_changes(requests, ("POST",)))
    _, rejects, _ = apply_typed_changes(orders, changes, methods=("POST",))
    received = requests.where("method = 'POST'").dropDuplicates(["seq"]).select(
        "seq", F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int")).alias("day"))
    accepted = changes.join(rejects.select("seq"), "seq", "left_anti").join(received, "seq")
    lines = pin(accepted.select("day", F.inline_outer("items")).withColumn("name", strip_ws(F.col("name")))
                .groupBy("name", "day").agg(F.sum("quantity").alias("units")))
    ends = lines.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    products = lines.where("name != ''").select("name").distinct()
    every_day = products.select("name", F.explode(F.sequence(F.lit(ends["first"]).cast("date"), F.lit(ends["last"]).cast("date"))).alias("day"))
    recent = Window.partitionBy("name").orderBy("day").rowsBetween(1 - days, Window.currentRow)
    return (every_day.join(lines, ["name", "day"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("long"))
            .withColumn(f"avg_{days}_days", F.avg("units").over(recent)))


ITEMS_BOUGHT_TOGETHER_SQL = r"""
WITH l AS (SELECT id, unnest(CAST(json_extract(items, '$[*]') AS JSON[])) AS e FROM shop_orders),
i AS (
  SELECT DISTINCT id, regexp_replace(CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.name')
                                          ELSE json_extract_string(e, '$') END, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name FROM l),
k AS (SELECT * FROM i WHERE name <> ''),
h AS (SELECT name, count(*) AS held FROM k GROUP BY name),
p AS (SELECT a.name AS item_a, b.name AS item_b, count(*) AS orders FROM k a JOIN k b ON a.id = b.id AND a.name < b.name GROUP BY 1, 2)
SELECT item_a, item_b, orders, orders::DOUBLE * (SELECT count(*) FROM shop_orders) / (x.held::DOUBLE * y.held) AS lift
FROM p JOIN h x ON p.item_a = x.name JOIN h y ON p.item_b = y.name
"""
