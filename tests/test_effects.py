import os

import numpy as np
import pytest

from cellcast.plans.effects import demand_effects, effects
from cellcast.plans.common import with_clock
from cellcast.sources.observations import read_train
from tests.rows import train_rows


def solved(rows):
    """Ridge effects of (terms, degrees, demand) rows from the normal equations."""
    names = sorted({t for terms, _, _ in rows for t in terms})
    known = [d for _, d, _ in rows if d is not None and np.isfinite(d)]
    middle = float(np.median(known)) if known else 0.0
    x = np.array([[t in terms for t in names] + [d if d is not None and np.isfinite(d) else middle] for terms, d, _ in rows], float)
    y = np.array([v for _, _, v in rows])
    shift = x.mean(axis=0)
    z = x - shift
    effect = np.linalg.solve(z.T @ z + np.eye(len(names) + 1), z.T @ (y - y.mean()))
    return dict(zip([*names, "Temperature"], effect)) | {"intercept": y.mean() - shift @ effect}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_effects_solve_the_normal_equations(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    yes = {"true", "yes", "allowed", "1"}
    rows = []
    for r in with_clock(read_train(spark, data_dir)).collect():
        if r.demand is None or not np.isfinite(r.demand):
            continue
        terms = {f"{c}={(r[c] if r[c] is not None else 'nan').strip()}" for c in ("RoadType", "Weather")}
        terms |= {f"{c}={v}" for c, v in (("hour", r.hour), ("lanes", r.lanes), ("day_of_week", None if r.day is None else r.day % 7)) if v is not None}
        terms |= {c for c in ("LargeVehicles", "Landmarks") if (r[c] or "").strip().lower() in yes}
        try:
            degrees = float(r.Temperature.strip(" \t\n\r\f\v"))
        except (AttributeError, ValueError):
            degrees = None
        rows.append((terms, degrees, r.demand))
    expected = solved(rows)
    found = {r.term: r for r in demand_effects(spark, data_dir).collect()}
    assert set(found) == set(expected) | {"LargeVehicles", "Landmarks"}
    for term, effect in expected.items():
        assert found[term].effect == pytest.approx(effect, abs=1e-7), term
    assert found["intercept"].rows == found["Temperature"].rows == len(rows)
    assert all(found[t].rows == sum(t in terms for terms, _, _ in rows) for t in found if t not in ("intercept", "Temperature"))


def test_very_many_terms_are_fitted_step_by_step(spark, sf001):
    train = read_train(spark, sf001)
    direct, steps = ({r.term: r.effect for r in effects(train, n).collect()} for n in (4000, 0))
    assert steps == pytest.approx(direct, abs=1e-6)


def test_few_rows(spark):
    assert effects(train_rows(spark, [{"Index": 1, "demand": None}, {"Index": 2, "demand": float("nan")}])).count() == 0
    one = {r.term: (r.rows, r.effect) for r in effects(train_rows(spark, [{"Index": 1, "demand": 0.5, "lanes": 2}])).collect()}
    assert one["intercept"] == (1, 0.5) and one["lanes=2"] == (1, 0) and one["LargeVehicles"] == (0, 0)
    # Two rows that differ in one term: half the gap of 0.6 is 0.3, and the penalty leaves a third of the gap.
    two = {r.term: r.effect for r in effects(train_rows(spark, [{"Index": i, "demand": 0.2 + 0.6 * i, "Landmarks": ["no", " Yes"][i]} for i in (0, 1)])).collect()}
    assert two["Landmarks"] == pytest.approx(0.2) and two["intercept"] == pytest.approx(0.4)
