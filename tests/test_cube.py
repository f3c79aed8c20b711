"""The dashboard cube's pairs are dealt in shares that fit in a task's memory (made-up lines)."""

from __future__ import annotations

from ordermart.operators import cleaning, cube
from ordermart.testing import row_multiset
from rows import line, raw_frame


def test_shares_of_pairs_follow_the_number_of_lines(spark, monkeypatch, capsys):
    cleaned = cleaning.clean_orders(raw_frame(spark, [line(item_id=str(i), order_id=str(100 + i % 5)) for i in range(12)]))
    whole = row_multiset(cube.dashboard_cube(cleaned).collect())
    monkeypatch.setattr(cube, "PAIRS_PER_TASK", 2)
    shared = cube.dashboard_cube(cleaned)
    capsys.readouterr()
    shared.explain()
    plan = capsys.readouterr().out
    assert "7), REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan
    assert row_multiset(shared.collect()) == whole
