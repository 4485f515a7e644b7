"""Price tables are the same however the lines are split into runs, and when
runs are stopped or repeated."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pricewise.plans import refresh as RF
from pricewise.plans.ingest import region_table_names
from pricewise.sources.tables import SCHEMAS


@pytest.fixture
def arriving(odd_dir, tmp_path):
    """The odd tables without charge lines, and a function that delivers a share of these in random order."""
    lines = pq.read_table(f"{odd_dir}/charge_lines.parquet")
    order = random.Random(3).sample(range(len(lines)), len(lines))
    for name in ("price_files", "hospitals"):
        os.symlink(f"{odd_dir}/{name}.parquet", tmp_path / f"{name}.parquet")

    def deliver(part, parts):
        pq.write_table(lines.take(order[part::parts]), tmp_path / f"charge_lines_{part}.parquet")

    return str(tmp_path), deliver


def test_regions_that_would_share_a_table():
    with pytest.raises(ValueError, match="share a table name"):
        region_table_names("prices", ["St. Paul", "st paul"])


def test_arriving_lines_are_read_once(spark, tmp_path):
    made = {"hospitals": [{"hospital_id": 1}], "price_files": [{"file_id": 1, "hospital_id": 1, "region": "Miami"}]}
    for name, rows in made.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    good = {"description": "Chest X-ray", "code_1": "71045", "code_1_type": "CPT", "standard_charge_negotiated_dollar": "80"}
    lines = [{"file_id": 1, "line_no": 1} | good, {"file_id": 1, "line_no": 2} | good, {"file_id": 1, "line_no": 3}]
    lines = spark.createDataFrame(lines, SCHEMAS["charge_lines"])
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    tables = RF.PriceTables(spark, str(tmp_path / "tables"))
    tables.create()
    RF.take_batch(tables, str(tmp_path))(lines.mapInArrow(counted, lines.schema), 0)
    assert (tables.current().count(), tables.quarantined().count()) == (2, 1)
    assert read.value == 3
