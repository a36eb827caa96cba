"""Vertex geometry of two-variable programs with both variables non-negative.

Every row and both axes are lines ``a1*x1 + a2*x2 = rhs``. Vertices are intersections of
two lines in the non-negative quadrant (Cramer's rule); feasible vertices satisfy every
row within 1e-9. The best feasible vertex solves the program unless the feasible region
is unbounded in an improving direction. Recession directions are tested exactly: in the
plane they lie on an axis or along a row line, so a short candidate list suffices.

All work is per assembled problem row (``tables.assemble``): the lines of one problem
are a short array, and pairs are formed inside that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.lp.tables import with_validation
from tidewater.session import cut_lineage

EPS = 1e-9
_LINE = "struct<id:string,a1:double,a2:double,rhs:double,sense:string>"


def two_variable(problems: DataFrame) -> DataFrame:
    """Valid problems with exactly two variables, both '>=0', with their line list."""
    checked = with_validation(problems)
    two = checked.filter(F.col("valid") & (F.size("V") == 2) & F.forall("V", lambda v: v["bound"] == ">=0"))
    cells = F.map_from_entries(F.transform("C", lambda c: F.struct(F.struct(c["row_id"], c["var_id"]), c["coef"])))
    staged = two.withColumn("_cells", cells)
    v1, v2 = F.col("V")[0]["var_id"], F.col("V")[1]["var_id"]

    def coef(r: Column, vid: Column) -> Column:
        return F.coalesce(F.element_at(F.col("_cells"), F.struct(r["row_id"], vid)), F.lit(0.0))

    rows = F.transform("R", lambda r: F.struct(
        F.concat(F.lit("row:"), r["row_id"].cast("string")).alias("id"),
        coef(r, v1).alias("a1"), coef(r, v2).alias("a2"), r["rhs"].alias("rhs"), r["sense"].alias("sense"),
    ).cast(_LINE))
    axes = F.array(
        F.struct(F.lit("axis:1").alias("id"), F.lit(1.0).alias("a1"), F.lit(0.0).alias("a2"), F.lit(0.0).alias("rhs"), F.lit(None).cast("string").alias("sense")).cast(_LINE),
        F.struct(F.lit("axis:2").alias("id"), F.lit(0.0).alias("a1"), F.lit(1.0).alias("a2"), F.lit(0.0).alias("rhs"), F.lit(None).cast("string").alias("sense")).cast(_LINE),
    )
    out = staged.select(
        "problem_id", "is_max",
        F.col("V")[0]["cost"].alias("cost1"), F.col("V")[1]["cost"].alias("cost2"),
        rows.alias("rows"), F.concat(rows, axes).alias("lines"),
    )
    # Stored once: the pair and feasibility expressions index these arrays many times, and
    # reading a stored array is far cheaper than rebuilding it at every access.
    return cut_lineage(out)


def _satisfies(r: Column, x1: Column, x2: Column, slack: float = EPS) -> Column:
    lhs = r["a1"] * x1 + r["a2"] * x2
    return (F.when(r["sense"] == "<=", lhs <= r["rhs"] + slack)
            .when(r["sense"] == ">=", lhs >= r["rhs"] - slack)
            .otherwise(F.abs(lhs - r["rhs"]) <= slack))


def with_vertices(two: DataFrame) -> DataFrame:
    """Add ``vertices``: every pair of lines (in line order) meeting in the quadrant."""
    lines = F.col("lines")
    n = F.size(lines)

    def meet(i: Column, j: Column) -> Column:
        a, b = lines[i], lines[j]
        det = a["a1"] * b["a2"] - a["a2"] * b["a1"]
        x1 = F.try_divide(a["rhs"] * b["a2"] - a["a2"] * b["rhs"], det)
        x2 = F.try_divide(a["a1"] * b["rhs"] - a["rhs"] * b["a1"], det)
        return F.struct(a["id"].alias("line_a"), b["id"].alias("line_b"), det.alias("det"), x1.alias("x1"), x2.alias("x2"))

    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(F.filter(idx, lambda j: j > i), lambda j: meet(i, j))))
    kept = F.filter(pairs, lambda p: (F.abs(p["det"]) >= EPS) & (p["x1"] >= -EPS) & (p["x2"] >= -EPS))
    clamped = F.transform(kept, lambda p: F.struct(
        p["line_a"].alias("line_a"), p["line_b"].alias("line_b"),
        F.greatest(p["x1"], F.lit(0.0)).alias("x1"), F.greatest(p["x2"], F.lit(0.0)).alias("x2"),
    ))
    return two.withColumn("vertices", clamped)


def with_feasible(two_v: DataFrame) -> DataFrame:
    """Add ``feasible``: vertices breaking no row by more than 1e-9, with their objective."""
    feas = F.filter("vertices", lambda p: F.forall("rows", lambda r: _satisfies(r, p["x1"], p["x2"])))
    with_obj = F.transform(feas, lambda p: F.struct(
        p["line_a"].alias("line_a"), p["line_b"].alias("line_b"), p["x1"].alias("x1"), p["x2"].alias("x2"),
        (F.col("cost1") * p["x1"] + F.col("cost2") * p["x2"]).alias("objective"),
    ))
    return two_v.withColumn("feasible", with_obj)


def _directions() -> Column:
    """Unit recession directions of the feasible region (candidates on axes and row lines)."""
    def unit(d1: Column, d2: Column) -> Column:
        norm = F.sqrt(d1 * d1 + d2 * d2)
        return F.struct(F.try_divide(d1, norm).alias("d1"), F.try_divide(d2, norm).alias("d2"))

    along_rows = F.flatten(F.transform("rows", lambda r: F.array(unit(r["a2"], -r["a1"]), unit(-r["a2"], r["a1"]))))
    cands = F.concat(F.array(unit(F.lit(1.0), F.lit(0.0)), unit(F.lit(0.0), F.lit(1.0))), along_rows)
    def homogeneous(d: Column) -> Column:
        return F.forall("rows", lambda r: (
            F.when(r["sense"] == "<=", r["a1"] * d["d1"] + r["a2"] * d["d2"] <= EPS)
            .when(r["sense"] == ">=", r["a1"] * d["d1"] + r["a2"] * d["d2"] >= -EPS)
            .otherwise(F.abs(r["a1"] * d["d1"] + r["a2"] * d["d2"]) <= EPS)))

    return F.filter(cands, lambda d: d["d1"].isNotNull() & (d["d1"] >= -EPS) & (d["d2"] >= -EPS) & homogeneous(d))


def best_vertex(two_f: DataFrame) -> DataFrame:
    """Status, optimum and an optimal vertex per problem, plus the distinct optimal points."""
    sense = F.when(F.col("is_max"), 1.0).otherwise(-1.0)

    def gain(d: Column) -> Column:
        return sense * (F.col("cost1") * d["d1"] + F.col("cost2") * d["d2"])

    dirs = _directions()
    feas = F.col("feasible")
    best = F.aggregate(feas, F.lit(None).cast("double"), lambda acc, p: F.when(
        acc.isNull() | (sense * p["objective"] > sense * acc), p["objective"]).otherwise(acc))
    staged = two_f.withColumns({
        "_unbounded": F.exists(dirs, lambda d: gain(d) > EPS),
        "_flat_ray": F.exists(dirs, lambda d: F.abs(gain(d)) <= EPS),
        "_best": best,
    })
    optimal_pts = F.array_distinct(F.transform(
        F.filter(feas, lambda p: F.abs(p["objective"] - F.col("_best")) <= EPS),
        lambda p: F.struct(F.round(p["x1"], 9).alias("x1"), F.round(p["x2"], 9).alias("x2")),
    ))
    staged = staged.withColumn("_opt", F.array_sort(optimal_pts))
    status = (F.when(F.size(feas) == 0, "Infeasible")
              .when(F.col("_unbounded"), "Unbounded")
              .when((F.size("_opt") >= 2) | F.col("_flat_ray"), "Optimal (infinite solutions)")
              .otherwise("Optimal"))
    staged = staged.withColumn("status", status)
    optimal = F.col("status").startswith("Optimal")
    first = F.filter(feas, lambda p: F.abs(p["objective"] - F.col("_best")) <= EPS)[0]
    return staged.select(
        "problem_id", "status",
        F.when(optimal, F.col("_best")).alias("objective"),
        F.when(optimal, first["x1"]).alias("x1"),
        F.when(optimal, first["x2"]).alias("x2"),
        F.when(optimal, F.col("_opt")).alias("optimal_points"),
    )


def vertex_rows(two_v: DataFrame, column: str = "vertices") -> DataFrame:
    """One row per vertex (or feasible vertex) of every problem."""
    return two_v.select("problem_id", F.explode(column).alias("p")).select("problem_id", "p.*")


def optimal_set(best: DataFrame) -> DataFrame:
    """One row per distinct optimal point of each solved problem, with the uniqueness flag."""
    return best.filter(F.col("status").startswith("Optimal")).select(
        "problem_id", "objective", (F.col("status") == "Optimal").alias("unique"),
        F.explode("optimal_points").alias("p"),
    ).select("problem_id", F.col("p.x1").alias("x1"), F.col("p.x2").alias("x2"), "objective", "unique")
