"""The anonymous release of the credit portfolio keeps its promises on every client."""

import random
from collections import Counter

import pytest

from ledgerline.operators.release import RANGES, anonymous_credit_release

SCHEMA = "client_id long, credit_score int, income long, debt long, overdue string"


@pytest.mark.parametrize("rows_at_once", [80, 200_000])
def test_groups_hide_clients_and_cannot_be_cut(spark, rows_at_once):
    generator = random.Random(4)
    rows = [(i, generator.randint(300, 850), int(generator.lognormvariate(10, 0.5)), generator.randrange(50_000), generator.choice(["Yes", "No", None]))
            for i in range(1500)]
    rows += [(i, 500, 20_000, 0, "No") for i in range(700)] + [(1, None, 5, 5, "No"), (2, 400, None, 5, "No"), (3, 400, 5, None, "No")]
    out = anonymous_credit_release(spark.createDataFrame(rows, SCHEMA), rows_at_once=rows_at_once)
    assert out.columns == [*RANGES, "overdue"]
    released = Counter(tuple(r) for r in out.collect())
    sizes = Counter()
    for (*box, _), count in released.items():
        sizes[tuple(box)] += count
    expected, members = Counter(), {box: [] for box in sizes}
    for _, *values, overdue in rows[:-3]:
        (box,) = [b for b in sizes if all(b[2 * i] <= v <= b[2 * i + 1] for i, v in enumerate(values))]
        expected[*box, overdue] += 1
        members[box].append(values)
    assert released == expected
    for found in members.values():
        assert len(found) >= 10
        for column in zip(*found):
            assert not any(10 <= sum(v <= cut for v in column) <= len(found) - 10 for cut in set(column))
    for i in range(3):
        span = max(r[i + 1] for r in rows[:-3]) - min(r[i + 1] for r in rows[:-3])
        assert sum((b[2 * i + 1] - b[2 * i]) * n for b, n in sizes.items()) / len(rows[:-3]) <= span / 4


def test_few_clients_are_withheld(spark):
    rows = [(i, 500 + i, 10, 10, "No") for i in range(10)]
    assert anonymous_credit_release(spark.createDataFrame(rows[:9], SCHEMA)).count() == 0
    assert anonymous_credit_release(spark.createDataFrame([], SCHEMA)).count() == 0
    assert anonymous_credit_release(spark.createDataFrame(rows, SCHEMA)).distinct().collect() == [(500, 509, 10, 10, 10, 10, "No")]
