"""Counts published with their totals, where withheld ones cannot be worked out.

Hiding a small count is not enough: a row's total minus its other counts gives it back.
So further counts have to be withheld.  Put the totals into a last row and a last column.
Every row and column is then a sum that readers know, and the withheld cells are links
between their row and their column.  A withheld number follows from published ones exactly
if its link lies on no cycle of withheld links.  That turns the question into one about a
graph with one node for each row and column:

* every small cell that lies on no cycle gets the cheapest one of four cells;
* cells that were added but are not needed are published again, greatest counts first.

What stays withheld is safe from adding and subtracting.  Readers who also use that counts
are never negative can still narrow a number down, so empty cells are withheld last of all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.sources.tables import CONFIG_MAX_ROWS, bounded_rows


def recoverable(withheld: np.ndarray) -> list[tuple[int, int]]:
    """The withheld cells whose numbers follow from the published ones.

    These are the links on no cycle.  A depth-first walk leaves links that lead back to an
    earlier node; each closes a cycle with the walked links between its ends.
    """
    rows = len(withheld)
    near: dict[int, list[int]] = {}
    for r, c in np.argwhere(withheld).tolist():
        near.setdefault(r, []).append(rows + c)
        near.setdefault(rows + c, []).append(r)
    above: dict[int, int | None] = {}  # node -> the node it was reached from, in order of the walk
    for root in near:
        if root in above:
            continue
        above[root] = None
        path = [(root, iter(near[root]))]
        while path:
            node, rest = path[-1]
            new = next((n for n in rest if n not in above), None)
            if new is None:
                path.pop()
            else:
                above[new] = node
                path.append((new, iter(near[new])))
    place = {node: i for i, node in enumerate(above)}
    seen, on_cycle = set(), set()
    for node in above:
        for end in near[node]:
            if place[end] > place[node] and above[end] != node:
                seen.add(node)
                while end not in seen:
                    seen.add(end)
                    on_cycle.add(end)
                    end = above[end]
    return [(min(n, up), max(n, up) - rows) for n, up in above.items() if up is not None and n not in on_cycle]


def withhold(small: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which cells to withhold so that no withheld number can be worked out, and none needlessly.

    Both arrays hold the totals in their last row and column.
    """
    held = small.copy()
    price = np.where(counts > 0, counts, counts.sum() + 1).astype(float)
    for r, c in recoverable(held):
        cost = np.where(held, 0, price)
        cycle = cost + cost[r] + cost[:, [c]]  # of (r, c) with another row and another column
        cycle[r], cycle[:, c] = np.inf, np.inf
        row, column = np.unravel_index(np.argmin(cycle), cycle.shape)
        held[row, column] = held[r, column] = held[row, c] = True
    added = np.argwhere(held & ~small)
    for r, c in added[np.argsort(-price[tuple(added.T)], kind="stable")].tolist():
        held[r, c] = False
        held[r, c] = bool(recoverable(held))
    return held


def counts_with_totals(rows: DataFrame, person: str, down: str, across: str, k: int = 5) -> DataFrame:
    """Row counts for each pair of two columns' values, with totals: ``level, <down>, <across>, n``.

    ``level`` is ``cell``, the name of the column that a total is for, or ``all``; columns
    that a level does not use are NULL.  Pairs without rows count 0.  ``n`` is NULL where it
    is withheld: for 1 to ``k - 1`` different persons, and where such a number could
    otherwise be worked out.  NULL is a value like any other; rows without a person are
    left out, and without rows there is no output.

    Spark counts; the finished report, at most ``CONFIG_MAX_ROWS`` cells, is then decided as
    a whole.  A greater one is refused: it needs coarser columns to be readable at all.
    """
    spark = rows.sparkSession
    each = rows.where(F.col(person).isNotNull()).groupBy(down, across, person).agg(F.count(F.lit(1)).alias("n"))
    counted = bounded_rows(each.cube(down, across).agg(
        F.grouping(down).alias("all_down"), F.grouping(across).alias("all_across"),
        F.sum("n").alias("n"), (F.count_distinct(person) < k).alias("small")))
    names = [[r[i] for r in counted if r.all_down == all_down and r.all_across == 1 - all_down]
             for i, all_down in ((0, 0), (1, 1))]
    shape = tuple(len(values) + 1 for values in names)
    if shape[0] * shape[1] > CONFIG_MAX_ROWS:
        raise ValueError(f"the report would have {shape[0]} x {shape[1]} cells, more than {CONFIG_MAX_ROWS}")
    place = [{value: i for i, value in enumerate(values)} for values in names]
    counts, small = np.zeros(shape, dtype=np.int64), np.zeros(shape, dtype=bool)
    for r in counted:
        cell = -1 if r.all_down else place[0][r[0]], -1 if r.all_across else place[1][r[1]]
        counts[cell], small[cell] = r.n, r.small
    held = withhold(small, counts)
    level = {(False, False): "cell", (False, True): down, (True, False): across, (True, True): "all"}
    report = [
        (level[i == len(names[0]), j == len(names[1])], *(v[p] if p < len(v) else None for v, p in zip(names, (i, j))),
         None if held[i, j] else int(counts[i, j]))
        for i, j in np.ndindex(shape)] if counted else []
    kinds = dict(rows.dtypes)
    return spark.createDataFrame(report, f"level string, `{down}` {kinds[down]}, `{across}` {kinds[across]}, n bigint")
