"""The subgroup search against all groups tried one by one."""

from fractions import Fraction
from itertools import combinations, product

import pytest
from wardstat.operators.subgroups import N, POSITIVE, count_cells, excess_subgroups
from wardstat.plans import common


def brute_force(rows, columns, at_least, count):
    """``rows`` are tuples with the outcome last."""
    mean = Fraction(sum(r[-1] for r in rows), len(rows))
    options = [[(i, v) for v in {r[i] for r in rows} - {None}] for i in range(len(columns))]
    text = lambda i, v: f"{columns[i]} {'>=' if columns[i] in at_least else '='} {v}"
    fits = lambda r, i, v: r[i] is not None and (r[i] >= v if columns[i] in at_least else r[i] == v)
    left, found = rows, []
    while len(found) < count:
        best = None
        for size in (1, 2, 3):
            for chosen in combinations(options, size):
                for conditions in product(*chosen):
                    group = [r for r in left if all(fits(r, i, v) for i, v in conditions)]
                    excess = sum(r[-1] for r in group) - len(group) * mean
                    key = (-excess, size, sorted(text(i, v) for i, v in conditions))
                    if best is None or key < best[0]:
                        best = key, conditions, group
        (excess, _, names), conditions, group = best
        if excess >= 0:
            break
        found.append((len(found) + 1, names, len(group), sum(r[-1] for r in group), float(-excess)))
        left = [r for r in left if not all(fits(r, i, v) for i, v in conditions)]
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_subgroups_equal_brute_force(spark, seed):
    import random
    draw = random.Random(seed)
    columns, at_least = ["b", "a_n", "a", "c_n"], ["a_n", "c_n"]
    rows = [(draw.choice(["x", "y", None]), draw.choice([1, 2, 9, 10, 11]), draw.choice("pqr"), draw.choice([0, 5, None]),
             int(draw.random() < 0.3)) for _ in range(60)]
    table = spark.createDataFrame(rows, "b string, a_n int, a string, c_n int, y int")
    got = [tuple(r) for r in excess_subgroups(table, "y", ["b", "a"], at_least, count=4).collect()]
    assert got == brute_force(rows, columns, at_least, 4) and got


def test_cells_are_counted_without_copying_rows(spark, capsys):
    """Several parts in one task, with nulls: the same sums as grouping by each set of columns."""
    table = spark.range(0, 25_000, 1, 1).selectExpr(
        "nullif(id % 7, 3) as a", "nullif(concat('v', id % 5), 'v2') as b", "id % 3 as c", f"id % 4 as {N}", f"id % 2 as {POSITIVE}")
    sets = {0: ("a", "b"), 1: ("b", "c")}
    found = count_cells(table, sets, at_once=10_000)
    found.explain()
    assert "Expand" not in capsys.readouterr().out
    for grouping, chosen in sets.items():
        cells = found.where(f"id = {grouping}").select(*chosen, N, POSITIVE).collect()
        plain = table.groupBy(*chosen).agg({N: "sum", POSITIVE: "sum"}).select(*chosen, f"sum({N})", f"sum({POSITIVE})").collect()
        assert {tuple(r) for r in cells} == {tuple(r) for r in plain} and len(cells) == len(plain)


def test_no_excess_no_groups(spark):
    same = spark.createDataFrame([("x", 1, 1)] * 3, "a string, n int, y int")
    assert excess_subgroups(same, "y", ["a"], ["n"]).isEmpty()
    assert excess_subgroups(same.limit(0), "y", ["a"], ["n"]).isEmpty()
