"""Column names are taken from the files, not from the declared schema."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from pricewise.plans.profiles import sanitize_column_names_job


def test_column_that_only_a_file_has(spark, small_dir, tmp_path):
    lines = pq.read_table(f"{small_dir}/charge_lines.parquet").slice(0, 5)
    for name in ("code 1", "Gross Charge (USD)", "a/b|c"):
        lines = lines.append_column(name, pa.array([name] * len(lines)))
    pq.write_table(lines, tmp_path / "charge_lines.parquet")
    shutil.copy(f"{small_dir}/charge_extracts.parquet", tmp_path)
    rows = sanitize_column_names_job(spark, str(tmp_path)).collect()
    got = {r["column_name"]: (r["safe_name"], r["collision"]) for r in rows if r["table_name"] == "charge_lines"}
    assert got["code 1"] == ("code_1", True) and got["code_1"] == ("code_1", True)
    assert got["Gross Charge (USD)"] == ("Gross_Charge__USD_", False) and got["a/b|c"] == ("a/b|c", False)
    assert [r["position"] for r in rows if r["table_name"] == "charge_lines"] == list(range(1, len(lines.column_names) + 1))
    assert not any(r["collision"] for r in rows if r["table_name"] == "charge_extracts")
