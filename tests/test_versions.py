"""Hand-worked price paths across file versions and setting mixes, on small
rows built here (odd ones included: padded payers, zero and missing prices,
missing codes, settings written many ways, a file with no hospital)."""

import datetime as dt
from decimal import Decimal

import pytest

from pricewise.operators.analytics import setting_mix
from pricewise.sources.tables import PRICE_FILES

CANON_SCHEMA = (
    "file_id long, line_no long, hospital_name string, description string, setting string, "
    "payer_name string, plan_name string, price decimal(18,6), cpt_code string, region string"
)


def _row(file_id, line_no, payer, price, code="00100", hospital="Bay General", setting="outpatient"):
    p = None if price is None else Decimal(str(price))
    return (file_id, line_no, hospital, "Knee scan", setting, payer, "PPO", p, code, "Miami")


def _file(file_id, hospital_id, day):
    d = dt.date.fromisoformat(day)
    return (file_id, hospital_id, "Miami", "tall", "csv", "UTF-8", f"f{file_id}.csv", d,
            dt.datetime.combine(d, dt.time()), None)


@pytest.fixture(scope="module")
def files(spark):
    rows = [_file(10, 1, "2025-01-01"), _file(11, 1, "2025-06-01"), _file(12, 1, "2025-09-01"), _file(99, None, "2025-02-01")]
    return spark.createDataFrame(rows, PRICE_FILES)


def test_setting_mix_shares(spark):
    rows = [
        _row(10, 1, "Acme", 10, setting="Inpatient"),
        _row(10, 2, "Acme", 10, setting=" IP "),
        _row(10, 3, "Acme", 10, setting="outpatient"),
        _row(10, 4, "Acme", 10, setting="Both"),
        _row(10, 5, "Acme", 10, setting=None),
        _row(10, 6, "Acme", 10, setting="ER"),
        _row(10, 7, "Acme", None, setting="inpatient"),
        _row(10, 8, "Acme", 10, setting="inpatient", hospital=None),
        _row(11, 1, "Acme", 10, setting="OP", hospital="Cape Clinic"),
    ]
    canon = spark.createDataFrame(rows, CANON_SCHEMA)
    got = {(r.hospital_name, r.setting_class): (r.lines, r.share) for r in setting_mix(canon).collect()}
    assert got == {
        ("Bay General", "inpatient"): (2, pytest.approx(2 / 6)),
        ("Bay General", "outpatient"): (1, pytest.approx(1 / 6)),
        ("Bay General", "both"): (1, pytest.approx(1 / 6)),
        ("Bay General", "other"): (2, pytest.approx(2 / 6)),
        ("Cape Clinic", "outpatient"): (1, pytest.approx(1.0)),
    }
