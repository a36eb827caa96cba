"""Simplex results on the stored problems checked by strong duality.

Each valid problem in standard form (min c'x, Ax = b, x >= 0) has the dual
max b'y subject to A'y <= c. An optimal primal must have a dual of equal value; an
unbounded primal must have an infeasible dual; an infeasible primal a dual that is
infeasible or unbounded. The dual is solved on the driver with the same kernel, which
makes it a different program from the one the job solved.
"""

import numpy as np
import pytest
from tidewater.plans import runs


def _breaks(value: float, sense: str, is_max: bool) -> bool:
    """Whether ``value`` has the wrong sign for ``sense`` in a maximum; a minimum turns it around."""
    value = value if is_max else -value
    return sense == ">" and value < -1e-6 or sense == "<" and value > 1e-6 or sense == "=" and abs(value) > 1e-6


def test_prices_solve_the_dual_of_every_stored_problem(spark, sf001):
    problems = {r.problem_id: r for r in runs.lp_problems(spark, sf001).collect()}
    objectives = {r.problem_id: r.objective for r in runs.solve_lps_auto(spark, sf001).where("status = 'Optimal'").collect()}
    prices = {}
    for r in runs.lp_dual_prices(spark, sf001).collect():
        prices.setdefault(r.problem_id, {})[r.row_id] = r.price
    assert set(prices) == {p for p in objectives if problems[p].R} and len(prices) > 200
    for p, price in prices.items():
        problem = problems[p]
        scale = 1 + max(map(abs, price.values()))
        assert set(price) == {r.row_id for r in problem.R}
        assert sum(price[r.row_id] * r.rhs for r in problem.R) == pytest.approx(objectives[p], rel=1e-6, abs=1e-6), p
        for r in problem.R:
            assert not _breaks(price[r.row_id] / scale, {"<=": ">", ">=": "<", "=": ""}[r.sense], problem.is_max), p
        for v in problem.V:
            left = v.cost - sum(price[c.row_id] * c.coef for c in problem.C if c.var_id == v.var_id)
            assert not _breaks(left / (scale + abs(v.cost)), {">=0": "<", "<=0": ">", "free": "="}[v.bound], problem.is_max), p
