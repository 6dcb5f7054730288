"""Release of the credit portfolio to outsiders: each client hides in a group with the same ranges of values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import pin

VALUES = {"credit_score": "score", "income": "income", "debt": "debt"}
RANGES = [f"{name}_{end}" for name in VALUES.values() for end in ("from", "to")]


def group_ranges(values: np.ndarray, clients: np.ndarray, k: int, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest values of each row's group.

    ``clients`` counts the clients behind each row. A group is cut near its middle, in
    the column where it is widest for that column's ``spans``, until no cut leaves
    ``k`` clients on both sides.
    """
    lows, highs = np.empty_like(values), np.empty_like(values)
    groups = [np.arange(len(values))]
    while groups:
        rows = groups.pop()
        low, high, total = values[rows].min(axis=0), values[rows].max(axis=0), clients[rows].sum()
        lows[rows], highs[rows] = low, high
        for column in np.argsort((low - high) / spans, kind="stable") if total >= 2 * k else ():
            order = rows[np.argsort(values[rows, column], kind="stable")]
            ends = np.flatnonzero(np.diff(values[order, column]))
            left = np.cumsum(clients[order])[ends]
            allowed = (left >= k) & (total - left >= k)
            if allowed.any():
                cut = ends[allowed][np.argmin(np.abs(2 * left[allowed] - total))] + 1
                groups += [order[:cut], order[cut:]]
                break
    return lows, highs


def _parts(points: DataFrame, spans: list[int], rows: int) -> DataFrame:
    """``points`` with ``part``: cut at medians until a part has at most ``rows`` points or only one value holds its middle.

    A cut needs a median below the upper quartile, so about a quarter of the points lies on either side at least.
    """
    points = points.withColumn("part", F.lit(1).cast("long"))
    while True:
        quartiles = [F.percentile_approx(c, [0.5, 0.75], 10_000).alias(f"{c}_q") for c in VALUES]
        widths = [((F.max(c) - F.min(c)) / F.lit(span)).alias(f"{c}_w") for c, span in zip(VALUES, spans)]
        large = points.groupBy("part").agg(F.count("*").alias("n"), *quartiles, *widths).where(F.col("n") > rows)
        choices = [F.when(F.col(f"{c}_q")[0] < F.col(f"{c}_q")[1],
                          F.struct(F.col(f"{c}_w").alias("width"), F.lit(c).alias("name"), F.col(f"{c}_q")[0].alias("at"))) for c in VALUES]
        cuts = pin(large.select("part", F.array_max(F.array(*choices)).alias("cut")).where("cut is not null"))
        if cuts.isEmpty():
            return points
        value = F.coalesce(*(F.when(F.col("cut.name") == c, F.col(c)) for c in VALUES))
        points = pin(points.join(cuts, "part", "left")
                     .withColumn("part", F.when(F.col("cut").isNull(), F.col("part"))
                                 .otherwise(2 * F.col("part") + (value > F.col("cut.at")).cast("long"))).drop("cut"))


def anonymous_credit_release(clients: DataFrame, k: int = 10, rows_at_once: int = 200_000) -> DataFrame:
    """One row per client with all three values: their ranges, shared with at least ``k - 1`` others, and ``overdue``.

    Groups don't overlap, and none can be cut further without leaving fewer than ``k``
    clients on a side. Clients without a score, income or debt are withheld, and all
    are if there are fewer than ``k``. Clients with equal values are counted first, so
    a value shared by many costs one row. Spark cuts the portfolio into parts of about
    ``rows_at_once`` different values, and each part is then finished in one task.
    """
    if rows_at_once < 8 * k:
        raise ValueError("rows_at_once must be at least 8 * k, so that every part keeps k clients")
    known = clients.select(*(F.col(c).cast("long").alias(c) for c in VALUES), F.col("overdue").cast("string").alias("overdue")).dropna(subset=list(VALUES))
    points = pin(known.groupBy(*VALUES).agg(F.count("*").alias("clients")))
    whole = points.agg(F.sum("clients").alias("clients"), *((F.max(c) - F.min(c)).alias(c) for c in VALUES)).first()
    spans = [max(1, whole[c] or 0) for c in VALUES]
    enough = (whole["clients"] or 0) >= k

    def ranged(part: pd.DataFrame) -> pd.DataFrame:
        values = part[list(VALUES)].to_numpy(np.int64)
        lows, highs = group_ranges(values, part["clients"].to_numpy(), k, np.array(spans))
        bounds = np.stack([lows, highs], axis=2).reshape(len(part), -1)
        return pd.DataFrame(np.hstack([values, bounds]), columns=[*VALUES, *(f"r_{r}" for r in RANGES)])

    schema = ", ".join(f"{c} long" for c in [*VALUES, *(f"r_{r}" for r in RANGES)])
    groups = _parts(points.where(F.lit(enough)), spans, rows_at_once).groupBy("part").applyInPandas(ranged, schema)
    return known.join(groups, list(VALUES)).select(*(F.col(f"r_{r}").alias(r) for r in RANGES), "overdue")
