"""Test that cell summaries are computed from partial sums without shuffling the vectors."""

import numpy as np
import pytest

from tests.support import physical_plan
from townvoice.operators.cell_upkeep import summarize_cells


def test_cell_summaries_preaggregate_before_shuffle_and_merge_across_tasks(
    spark, no_shortcuts
):
    entries = spark.range(0, 500, 1, 3).selectExpr(
        "id % 4 cell", "array(float(id)) embedding"
    )
    cells = summarize_cells(entries)
    assert "MapInArrow" in physical_plan(cells).partition("Exchange")[2]
    assert cells.count() == 4
    for cell in cells.collect():
        members = np.arange(cell.cell, 500, 4)
        actual = [cell.size, *np.frombuffer(cell.centre + cell.spread, np.float32)]
        assert actual == pytest.approx([125, members.mean(), members.std()])
