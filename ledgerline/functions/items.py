"""Order line items and order fields as column expressions.

Stored items are a JSON array. The current form holds objects
``{"name", "quantity"}``; the legacy form holds plain strings, read here as
quantity 1. Parsing goes through Spark's VARIANT type element by element, so
key order, spacing and ``\\u`` escapes do not matter and a mixed array still
parses. Everything is a built-in expression evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws
from ledgerline.sources.tables import ITEMS_TYPE

# Letters and digits only, once '-' and '_' are removed; \z rejects a trailing newline.
ORDER_NUMBER_PATTERN = r"\A[\p{L}\p{N}]+\z"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return _kind(v).startswith("OBJECT")


def _is_string(v: Column) -> Column:
    return _kind(v) == "STRING"


def item_variants(items_json: Column) -> Column:
    """The stored array as ``array<variant>``; null unless it is a JSON array."""
    return F.from_json(items_json, "array<variant>")


def parse_items(items_json: Column) -> Column:
    """Typed items ``array<struct<name, quantity>>`` from the stored JSON.

    An object gives its name and quantity as stored; a string gives (string, 1).
    """
    def element(v):
        return (F.when(_is_object(v), F.struct(
                    F.try_variant_get(v, "$.name", "string").alias("name"),
                    F.try_variant_get(v, "$.quantity", "int").alias("quantity")))
                .otherwise(F.struct(F.try_variant_get(v, "$", "string").alias("name"),
                                    F.lit(1).alias("quantity"))))
    return F.transform(item_variants(items_json), element).cast(ITEMS_TYPE)


def legacy_item_names(items_json: Column) -> Column:
    """Names joined by ``, `` when the array holds only strings (at least one); else null."""
    vs = item_variants(items_json)
    only_strings = (F.size(vs) > 0) & F.forall(vs, _is_string)
    return F.when(only_strings, F.array_join(F.transform(vs, lambda v: F.try_variant_get(v, "$", "string")), ", "))


def format_items(items: Column) -> Column:
    """``name (quantity)`` joined by ``, ``; an empty or missing list gives ''."""
    text = F.array_join(F.transform(items, lambda x: F.concat(
        x["name"], F.lit(" ("), x["quantity"].cast("string"), F.lit(")"))), ", ")
    return F.coalesce(text, F.lit(""))


def total_quantity(items: Column) -> Column:
    """Sum of quantities; 0 for an empty or missing list."""
    total = F.aggregate(items, F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(x["quantity"].cast("bigint"), F.lit(0).cast("bigint")))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def add_item(items: Column, name: str | Column, quantity: int | Column = 1) -> Column:
    """Append (stripped name, quantity) unless the stripped name is empty.

    Repeated names are appended again, never merged.
    """
    stripped = strip_ws(name if isinstance(name, Column) else F.lit(name))
    qty = quantity if isinstance(quantity, Column) else F.lit(quantity)
    new = F.struct(stripped.alias("name"), qty.cast("int").alias("quantity"))
    return F.when(stripped != "", F.array_append(items, new)).otherwise(items)


def remove_item(items: Column, index: int | Column) -> Column:
    """Drop the item at 0-based ``index``; shorter lists are unchanged."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.filter(items, lambda x, i: i != idx)


def items_to_json(items: Column) -> Column:
    """Canonical JSON array of ``{"name", "quantity"}`` objects."""
    return F.to_json(items)


def items_from_json(text: Column) -> Column:
    return F.from_json(text, ITEMS_TYPE)


def split_item_lines(text: Column) -> Column:
    """Item names typed one per line: split at line breaks, strip, drop blanks."""
    pieces = F.transform(F.split(text, r"\r\n|\r|\n", -1), strip_ws)
    return F.filter(pieces, lambda s: s != "")


def is_valid_order_number(number: Column) -> Column:
    """True when, with every ``-`` and ``_`` removed, a non-empty run of
    Unicode letters and digits remains."""
    return F.coalesce(F.translate(number, "-_", "").rlike(ORDER_NUMBER_PATTERN), F.lit(False))


def format_money(amount: Column) -> Column:
    """``$1,234.50``: comma thousands, two decimals, half-even on the exact double."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))
