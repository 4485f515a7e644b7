"""Streams resume after a stop without loss or double counting."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from price_tables import assert_same, duck
from pricewise.streaming import charge_ingest as SC
from pricewise.sources.tables import read_table


def _split(src: str, out_dir: str, name: str, parts: int, order_col: str) -> list[str]:
    """Write ``name`` as ``parts`` Parquet files in arrival order."""
    t = pq.read_table(f"{src}/{name}.parquet").sort_by(order_col)
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(out_dir, f"{name}_{i:03d}.parquet")
        pq.write_table(piece, p)
        paths.append(p)
    return paths


def test_charge_ingest_resumes_after_stop(spark, odd_dir):
    tmp = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(tmp, "staged")
    live = os.path.join(tmp, "live")
    os.makedirs(staged)
    os.makedirs(live)
    files = _split(odd_dir, staged, "charge_lines", 6, "received_at")
    landed, arrivals, ckpt = (os.path.join(tmp, x) for x in ("landed", "arrivals", "ckpt"))
    # first run sees half the files, then stops; the second run resumes
    for p in files[:3]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    SC.run_charge_ingest(spark, live, landed, arrivals, ckpt)
    for p in files[3:]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    SC.run_charge_ingest(spark, live, landed, arrivals, ckpt)
    # a rerun with nothing new changes nothing
    SC.run_charge_ingest(spark, live, landed, arrivals, ckpt)
    got = sorted(tuple(r) for r in SC.landed_lines(spark, landed, arrivals).collect())
    want = sorted(
        tuple(r) for r in duck(odd_dir).execute(SC.STREAM_CHARGE_INGEST_SQL + " ORDER BY 1, 2").fetchall()
    )
    assert [(a, b, d) for a, b, _, d in got] == [(a, b, d) for a, b, _, d in want]
    assert spark.read.parquet(landed).groupBy("file_id", "line_no").count().where("count > 1").count() == 0


def _in_parts(src: str, name: str, order_col: str) -> str:
    """A folder with ``name`` as a folder of parts, of which the latest rows are the oldest file."""
    live = tempfile.mkdtemp(prefix="stream-")
    folder = os.path.join(live, f"{name}.parquet")
    os.makedirs(folder)
    for age, path in enumerate(_split(src, folder, name, 4, order_col)):
        os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))
    return live


def test_charge_ingest_reads_a_table_in_parts(spark, odd_dir):
    live = _in_parts(odd_dir, "charge_lines", "received_at")
    assert_same(SC.stream_charge_ingest_job(spark, live), duck(odd_dir), SC.STREAM_CHARGE_INGEST_SQL)
