"""Search for the groups of rows in which an outcome is most in excess.

A group is described by at most three conditions on different columns. All such groups are compared,
not a sample of them: rows are counted by the values of every three columns, and the sums for "at
least this value" come from running totals over those counts. The counts depend on the number of
different values, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.session import work_dir

FOUND = "gain string, conditions array<struct<column: string, value: string>>"
#: Columns of counts, named apart from any column of the table.
N, POSITIVE = "__n", "__positive"
#: Rows counted together in a task, about 50 MB of them.
COUNTED_ROWS = 500_000


def phrase(column: str, value: object, ordered: bool) -> str:
    return f"{column} {'>=' if ordered else '='} {value}"


class _Axis:
    """The conditions on one column, and each cell's place among them. The last place is "no condition"."""

    def __init__(self, column: str, values: pd.Series, ordered: bool):
        codes, distinct = pd.factorize(values, sort=True)
        self.column, self.ordered, self.size = column, ordered, len(distinct)
        self.values = [str(int(v)) if ordered else str(v) for v in distinct]
        self.codes = np.where(codes < 0, self.size, codes)
        by_text = sorted(range(self.size), key=lambda i: phrase(column, self.values[i], ordered))
        self.rank = np.full(self.size + 1, self.size)
        self.rank[by_text] = np.arange(self.size)

    def totals(self, grid: np.ndarray, at: int) -> np.ndarray:
        """Sums of ``grid`` for each condition along dimension ``at``, and for none."""
        everything = grid.sum(axis=at, keepdims=True)
        cells = np.take(grid, range(self.size), axis=at)
        if self.ordered:
            cells = np.flip(np.cumsum(np.flip(cells, at), axis=at), at)
        return np.concatenate([cells, everything], axis=at)


def best_conditions(cells: pd.DataFrame, gains: np.ndarray, columns: Sequence[str], ordered: Sequence[str]) -> tuple | None:
    """(gain, [(column, value), ...]) with the largest sum of ``gains`` above 0, or None.

    Ties go to fewer conditions, then to the list of phrases that sorts first. The column with the
    most values is swept value by value, so memory is that of a table over the other columns.
    """
    axes = [_Axis(c, cells[c], c in ordered) for c in sorted(columns)]
    swept = max(range(len(axes)), key=lambda i: axes[i].size)
    wide, others = axes[swept], [a for i, a in enumerate(axes) if i != swept]
    shape = [a.size + 1 for a in others]
    order = np.argsort(wide.codes, kind="stable")
    bounds = np.searchsorted(wide.codes[order], np.arange(wide.size + 2))
    above, everything, best = np.zeros(shape, gains.dtype), np.zeros(shape, gains.dtype), None
    for place in [*range(wide.size - 1, -1, -1), wide.size]:
        part = order[bounds[place]:bounds[place + 1]]
        grid = np.zeros(shape, gains.dtype)
        np.add.at(grid, tuple(a.codes[part] for a in others), gains[part])
        everything = everything + grid
        if wide.ordered:
            above = above + grid
            grid = above
        if place == wide.size:
            grid = everything
        for at, axis in enumerate(others):
            grid = axis.totals(grid, at)
        top = grid.max()
        if top <= 0 or (best and top < -best[0]):
            continue
        ties = np.argwhere(grid == top)
        used = sum((ties[:, at] < a.size).astype(int) for at, a in enumerate(others)) if others else np.zeros(len(ties))
        first = ties[np.lexsort([*[a.rank[ties[:, at]] for at, a in reversed(list(enumerate(others)))], used])[0]]
        places = [*first[:swept], place, *first[swept:]]
        chosen = [(a.column, a.values[p], a.ordered) for a, p in zip(axes, places, strict=True) if p < a.size]
        found = (-int(top), len(chosen), [phrase(*c) for c in chosen], [c[:2] for c in chosen])
        best = min(best, found) if best else found
    return (-best[0], best[3]) if best else None


def _cells(part: pa.Table, chosen: Sequence[str], grouping: int, schema: pa.Schema) -> pa.Table:
    """Sums of ``part`` by the values of the ``chosen`` columns; the other columns are null."""
    found = part.group_by(list(chosen), use_threads=False).aggregate([(N, "sum"), (POSITIVE, "sum")])
    known = {"id": pa.repeat(pa.scalar(grouping, pa.int64()), len(found)), N: found[f"{N}_sum"], POSITIVE: found[f"{POSITIVE}_sum"],
             **{c: found[c] for c in chosen}}
    return pa.table([known.get(f.name, pa.nulls(len(found), f.type)) for f in schema], schema.names)


def count_cells(rows: DataFrame, sets: dict[int, Sequence[str]], at_once: int = COUNTED_ROWS) -> DataFrame:
    """The counts of ``rows`` summed by each of the ``sets`` of columns, whose key is the result's ``id``.

    Tasks sum up ``at_once`` rows or a few more for one set after the other. Only these sums are shuffled, where grouping sets
    would first copy every row once for each set.
    """
    columns = [c for c in rows.columns if c not in (N, POSITIVE)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            part = pa.Table.from_batches(waiting)
            schema = part.schema.insert(0, pa.field("id", pa.int64()))
            for grouping, chosen in sets.items():
                yield from _cells(part, chosen, grouping, schema).to_batches(max_chunksize=50_000)

        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= at_once:
                yield from counted()
                waiting, size = [], 0
        if size:
            yield from counted()

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(count, f"id long, {types}").groupBy("id", *columns).agg(*[F.sum(c).alias(c) for c in (N, POSITIVE)])


def excess_subgroups(rows: DataFrame, target: str, equal: Sequence[str], at_least: Sequence[str],
                     conditions: int = 3, count: int = 10) -> DataFrame:
    """Up to ``count`` separate groups: rank, conditions, total_encounters, readmitted_count, excess.

    ``excess`` is how many more rows have ``target`` 1 than the whole table's mean would give. The group
    with the largest one comes first; its rows are set aside before the next is sought. Columns of
    ``equal`` are compared with single values, integer columns of ``at_least`` with lower limits. Null
    meets no condition.

    The counts by three columns are made once. A group's rows are then taken off them, so no row is
    counted more than twice, whatever the number of groups.
    """
    spark = rows.sparkSession
    work_dir(spark)
    columns = sorted([*equal, *at_least])
    totals = [F.sum(c).alias(c) for c in (N, POSITIVE)]
    left = rows.groupBy(*columns).agg(F.count("*").alias(N), F.sum(F.col(target).cast("long")).alias(POSITIVE)).checkpoint(eager=True)
    everyone, positive = left.agg(F.coalesce(F.sum(N), F.lit(0)), F.coalesce(F.sum(POSITIVE), F.lit(0))).first()
    ids = dict(enumerate(combinations(columns, min(conditions, len(columns)))))
    # Gains are compared as integers: excess times the number of rows. Beyond 64 bits Python's own are used.
    kind = np.int64 if everyone < 2 ** 31 else object

    def search(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        gains = cells[POSITIVE].to_numpy().astype(kind) * everyone - cells[N].to_numpy().astype(kind) * positive
        best = best_conditions(cells, gains, ids[key[0]], at_least)
        found = [(str(best[0]), [{"column": c, "value": v} for c, v in best[1]])] if best else []
        return pd.DataFrame(found, columns=["gain", "conditions"])

    table, result = count_cells(left, ids).checkpoint(eager=True), []
    text = lambda found: [phrase(c["column"], c["value"], c["column"] in at_least) for c in found["conditions"]]
    while len(result) < count:
        found = table.groupBy("id").applyInPandas(search, FOUND).collect()  # at most one row a set of columns
        if not found:
            break
        best = min(found, key=lambda r: (-int(r["gain"]), len(r["conditions"]), text(r)))
        meets = F.lit(True)
        for c in best["conditions"]:
            column = F.col(c["column"])
            meets &= column >= int(c["value"]) if c["column"] in at_least else column == c["value"]
        meets = F.coalesce(meets, F.lit(False))
        taken = left.where(meets)
        size = taken.agg(*totals).first()
        result.append((len(result) + 1, text(best), size[N], size[POSITIVE], int(best["gain"]) / everyone))
        left = left.where(~meets)
        # Emptied cells stay: their values still count as found in the column.
        less = count_cells(taken, ids).withColumns({c: -F.col(c) for c in (N, POSITIVE)})
        table = table.unionByName(less).groupBy("id", *columns).agg(*totals).checkpoint(eager=True)
    return spark.createDataFrame(result, "rank int, conditions array<string>, total_encounters long, readmitted_count long, excess double")
