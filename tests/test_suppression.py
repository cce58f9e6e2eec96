"""Published counts: what is withheld cannot be worked out, and nothing is withheld needlessly."""

from __future__ import annotations

import numpy as np
import pytest

from cloakwork.operators import suppression


def worked_out(withheld: np.ndarray) -> set[tuple[int, int]]:
    """Withheld cells that the sums of rows and columns determine, by linear algebra."""
    cells = np.argwhere(withheld).tolist()
    sums = np.array([[float(cell[axis] == i) for cell in cells] for axis in (0, 1) for i in range(withheld.shape[axis])])
    rank = np.linalg.matrix_rank(sums) if cells else 0
    return {tuple(cell) for i, cell in enumerate(cells)
            if np.linalg.matrix_rank(np.vstack([sums, np.eye(len(cells))[i]])) == rank}


def with_totals(inner: np.ndarray) -> np.ndarray:
    rows = np.vstack([inner, inner.sum(axis=0)])
    return np.hstack([rows, rows.sum(axis=1, keepdims=True)])


@pytest.mark.parametrize("seed", range(60))
def test_withheld_cells_are_safe_and_needed(seed):
    random = np.random.default_rng(seed)
    shape = random.integers(1, 7, 2)
    counts = with_totals(random.integers(0, 12, shape) * random.integers(0, 2, shape))
    small = (counts > 0) & (counts < random.integers(2, 9))
    assert set(suppression.recoverable(small)) == worked_out(small)
    held = suppression.withhold(small, counts)
    assert (held | small == held).all() and not worked_out(held)
    for r, c in np.argwhere(held & ~small).tolist():
        held[r, c] = False
        assert worked_out(held)
        held[r, c] = True


def test_counts_with_totals(spark):
    # Made-up claims: member, department, month.  One member alone is in eye in May.
    rows = [(m, dept, month) for m in range(6) for dept, month in (("ear", "4"), ("ear", "5"), ("eye", "4"), (None, "4"), (None, "4"))]
    rows += [(9, "eye", "5"), (9, "eye", "5"), (None, "eye", "5")]
    table = spark.createDataFrame(rows, "member int, dept string, month string")
    got = {tuple(r)[:3]: r.n for r in suppression.counts_with_totals(table, "member", "dept", "month", k=5).collect()}
    whole = {("cell", "ear", "4"): 6, ("cell", "ear", "5"): 6, ("cell", "eye", "4"): 6, ("cell", "eye", "5"): 2, ("cell", None, "4"): 12,
             ("cell", None, "5"): 0, ("dept", "ear", None): 12, ("dept", "eye", None): 8, ("dept", None, None): 12,
             ("month", None, "4"): 24, ("month", None, "5"): 8, ("all", None, None): 32}
    assert got.keys() == whole.keys() and got["cell", "eye", "5"] is None
    assert [key for key, n in got.items() if n is None] and all(n in (None, whole[key]) for key, n in got.items())
    assert sum(n is None for n in got.values()) == 4
    everything = {tuple(r)[:3]: r.n for r in suppression.counts_with_totals(table, "member", "dept", "month", k=1).collect()}
    assert everything == whole
    assert suppression.counts_with_totals(table.where("member is null"), "member", "dept", "month").isEmpty()


def test_reports_too_long_to_read_are_refused(spark):
    wide = spark.range(400).selectExpr("id as member", "id as a", "id as b")
    with pytest.raises(ValueError, match="401 x 401"):
        suppression.counts_with_totals(wide, "member", "a", "b")
