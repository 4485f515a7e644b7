"""Files are conformed by their headers, and files that no layout describes are named."""

import csv

from pricewise.sources import layouts
from pricewise.sources.layouts import LAYOUTS, read_cells, rows_by_layout

TALL = ["Setting", "Description", "FILE_ID", "line_no", "payer_name", "plan_name", "Standard_Charge | Negotiated_Dollar", "Code|1", "code | 1 | type"]


def written(path, rows):
    with open(path, "w", newline="") as out:
        csv.writer(out).writerows(rows)


def test_rows_by_layout(spark, tmp_path):
    # Made-up rows: a known header in another order and spelling, and an unknown one.
    written(tmp_path / "a.csv", [TALL, ["both", "N/A\nscan", "7", "2", " Acme ", "", "1.50", "00100", "CPT"]])
    written(tmp_path / "b.csv", [["fee", "service"], ["1", "x"]])
    cells = read_cells(spark, str(tmp_path)).cache()
    rows, unknown = rows_by_layout(cells)
    assert set(rows) == {layout.name for layout in LAYOUTS}
    assert rows["extract"].count() == 0
    [row] = rows["tall"].collect()
    assert (row.file_id, row.line_no, row.description, row.payer_name) == (7, 2, "N/A\nscan", " Acme ")
    assert (row.code_1, row.code_1_type, row.code_2, row.plan_name) == ("00100", "CPT", None, None)
    [other] = unknown.collect()
    assert other.path.endswith("b.csv") and other.header[:2] == ["fee", "service"]
    cells.unpersist()


def test_headers_are_found_without_sorting_the_cells(spark, tmp_path, monkeypatch):
    # Made-up file with a header that no layout has.
    written(tmp_path / "a.csv", [["fee", "service"], ["1", "x"], ["0", "a"]])
    plans = []

    def keep_plan(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(layouts, "landed", keep_plan)
    _, unknown = rows_by_layout(read_cells(spark, str(tmp_path)))
    assert [r.header[:2] for r in unknown.collect()] == [["fee", "service"]]
    assert plans and not any("SortAggregate" in plan for plan in plans)
