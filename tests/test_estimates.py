"""Forecasts of the open book and summaries of its changes."""

import math

import numpy as np
import pytest
from bookdiff.operators.lifecycle import TERMINAL
from bookdiff.plans import book, runs


def test_forecast_agrees_with_following_the_moves_step_by_step(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = book.order_book_forecast(spark, tables).collect()
    states = book.lifecycle_states(spark, tables).toPandas().sort_values(["order_nbr", "line_nbr", "snapshot_date"])
    following = states.groupby(["order_nbr", "line_nbr"])["state"].shift(-1)
    moves = states.assign(following=following)[~states["is_terminal"] & following.notna()]
    names = sorted(set(states["state"]))
    table = np.zeros((len(names), len(names)))
    for (a, b), n in moves.groupby(["state", "following"]).size().items():
        table[names.index(a), names.index(b)] = n
    for i, name in enumerate(names):
        table[i] = np.eye(len(names))[i] if name in TERMINAL else table[i] / table[i].sum()
    after = np.linalg.matrix_power(table, 1 << 20)
    latest = states[(states["snapshot_date"] == states["snapshot_date"].max()) & ~states["is_terminal"]].groupby("state").size()
    for r in rows:
        assert r.probability == pytest.approx(after[names.index(r.state), names.index(r.outcome)], abs=1e-6)
        assert r.lines == latest.get(r.state, 0)
        assert r.expected_value == pytest.approx(float(r.open_value) * r.probability)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_profile_is_close_to_the_exact_figures(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    found = runs.period_change_profile(spark, tables).toPandas()
    delta = book.delta_history(spark, tables).toPandas()
    import pandas as pd

    dates = pd.to_datetime(delta["snapshot_date"])
    starts = {
        "week": (dates - pd.to_timedelta(dates.dt.weekday, unit="D")).dt.date,
        "month": dates.dt.to_period("M").dt.start_time.dt.date,
        "all": pd.Series(delta["snapshot_date"].min(), index=delta.index),
    }
    groups = {
        (period, start, notes): rows for period, start_of in starts.items() for (start, notes), rows in delta.groupby([start_of, "notes"])
    }
    assert set(groups) == set(found[["period", "start", "notes"]].itertuples(index=False, name=None)) and len(groups) == len(found)
    for r in found.itertuples():
        rows = groups[r.period, r.start, r.notes]
        orders = rows["order_nbr"].nunique()
        assert r.changed_lines == len(rows) and abs(r.changed_orders - orders) <= max(2, 0.05 * orders)
        values = sorted(abs(v) for v in rows["delta_ext_price"])
        for share, value in ((0.5, r.p50_change), (0.9, r.p90_change)):
            low, high = values.index(value) + 1, len(values) - values[::-1].index(value)
            wanted, slack = math.ceil(share * len(values)), max(1, 0.02 * len(values))
            assert low - slack <= wanted <= high + slack
