"""Matching of lost and new lines, one to one."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bookdiff.operators.losses import _match_group, match_closest
from bookdiff.plans import book


def plain_matches(old, new):
    """All pairs in order, each line taken once."""
    pairs = sorted((abs(n[0] - o[0]), abs(n[1] - o[1]), o[2:], n[2:], o, n) for o in old for n in new)
    taken, found = set(), []
    for *_, o, n in pairs:
        if ("old", o) not in taken and ("new", n) not in taken:
            taken |= {("old", o), ("new", n)}
            found.append((o, n))
    return found


@pytest.mark.parametrize("seed", range(60))
def test_closest_pairs_as_if_all_were_listed(seed):
    rng = random.Random(seed)

    def lines(name):
        return [
            (Decimal(rng.randint(0, 6)), Decimal(rng.randint(0, 4)) / 2, f"{name}{rng.randint(0, 3)}", n)
            for n in range(rng.randint(0, 14))
        ]

    old, new = lines("A"), lines("B")
    assert match_closest(old, new) == plain_matches(old, new)


def test_lines_of_the_same_order_go_first(spark):
    import pandas as pd

    rows = [  # is_new, order, line, quantity, price
        (False, "A", 1, 5, 1), (False, "B", 1, 9, 1), (True, "A", 2, 9, 1), (True, "C", 1, 5, 1), (True, "C", 2, 5, 2),
    ]
    lines = pd.DataFrame(
        [("2026-01-05", "C1", "I1", o, n, new, Decimal(q), Decimal(p)) for new, o, n, q, p in rows],
        columns=["snapshot_date", "customer_id", "inventory_id", "order_nbr", "line_nbr", "is_new", "open_qty", "unit_price"],
    )
    found = _match_group(lines)
    columns = ["old_order_nbr", "old_line_nbr", "new_order_nbr", "new_line_nbr"]
    assert found[columns].values.tolist() == [["A", 1, "A", 2], ["B", 1, "C", 1]]


def test_replaced_lines_are_lost_and_new_and_matched_once(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    found = book.replaced_lines(spark, tables).toPandas()
    assert len(found)
    old, new = ["snapshot_date", "old_order_nbr", "old_line_nbr"], ["snapshot_date", "new_order_nbr", "new_line_nbr"]
    assert not found.duplicated(old).any() and not found.duplicated(new).any()
    lost = book.deletion_reasons(spark, tables).where(F.col("reason").isin("canceled", "removed")).toPandas()
    assert set(found[old].itertuples(index=False, name=None)) <= set(
        lost[["snapshot_date", "order_nbr", "line_nbr"]].itertuples(index=False, name=None)
    )
    first = book.line_first_last_seen(spark, tables).toPandas()
    assert set(found[new].itertuples(index=False, name=None)) <= set(
        first[["first_seen", "order_nbr", "line_nbr"]].itertuples(index=False, name=None)
    )
