"""Hand-worked answers on a ten-row price table (made-up hospitals and payers)."""

import pytest
from pyspark.sql import functions as F

from pricewise.functions.prices import parse_price
from pricewise.operators import analytics as A
from pricewise.operators.pages import page_bounds
from pricewise.operators.profiling import duplicate_counts

ROWS = [
    (1, "Alpha", "MRI brain", "outpatient", "Acme", "PPO", "100.00", "70551", "Miami"),
    (2, "Alpha", "MRI brain", "outpatient", "Acme", "PPO", "100.00", "70551", "Miami"),
    (3, "Alpha", "MRI brain", "Inpatient", "Bolt", "HMO", "400.00", "70551", "Miami"),
    (4, "Alpha", "Anesthesia", "inpatient", None, None, "0", "00100", "Miami"),
    (5, "Beta", "MRI brain", "outpatient", "Acme", "PPO", "200.00", "70551", "Philadelphia"),
    (6, "Beta", "Anesthesia", "Both", "Bolt", "HMO", "see contract", "00100", "Philadelphia"),
    (7, "Beta", "CT perfusion", "outpatient", "Bolt", "HMO", "1000.00", "0042T", "Philadelphia"),
    (8, "Gamma", "mri knee", "Outpatient", " Acme ", "PPO", "1000.01", "73721", "Tampa"),
    (9, "Gamma", "Lab panel", "outpatient", "Acme", None, None, None, "Tampa"),
    (10, "Gamma", "Lab panel", "outpatient", "Acme", None, None, None, "Tampa"),
]


@pytest.fixture(scope="module")
def canon(spark):
    df = spark.createDataFrame(
        ROWS,
        "line_no long, hospital_name string, description string, setting string, payer_name string, "
        "plan_name string, price_text string, cpt_code string, region string",
    )
    return df.select(F.lit(1).cast("long").alias("file_id"), "*", parse_price("price_text").alias("price")).drop("price_text")


def test_hospital_summary(canon):
    got = {r[0]: tuple(r[1:]) for r in A.hospital_summary(canon).collect()}
    assert got == {
        "Alpha": ("Miami", 150.0, 2, 2),
        "Beta": ("Philadelphia", 600.0, 3, 2),
        "Gamma": ("Tampa", 1000.01, 1, 2),
    }


def test_duplicate_rows(canon):
    got = duplicate_counts(canon.drop("line_no"), "file_id", []).collect()[0]
    assert got["exact_copies"] == 2


def test_cheapest_hospital(canon):
    got = {r[0]: (r[1], r[2]) for r in A.cheapest_hospital(A.treatment_hospital_avg(canon)).collect()}
    assert got == {
        "Anesthesia": ("Alpha", 0.0),
        "CT perfusion": ("Beta", 1000.0),
        "Lab panel": ("Gamma", None),
        "MRI brain": ("Alpha", 200.0),
        "mri knee": ("Gamma", 1000.01),
    }


def test_region_box_plot(canon):
    got = {r["region"]: r for r in A.region_price_distribution(canon).collect()}
    m = got["Miami"]
    assert (m["q1"], m["median"], m["q3"], m["low_whisker"], m["high_whisker"], m["outliers"]) == (75, 100, 175, 0, 100, 1)


@pytest.mark.parametrize("n,page,expected", [(0, 1, (1, 1)), (20, 1, (1, 1)), (21, 5, (2, 2)), (21, 0, (2, 1))])
def test_page_bounds(n, page, expected):
    assert page_bounds(n, page) == expected


def test_payer_region_wide_matches_long_form(canon):
    long = {(r[0], r[1]): (r[2], r[3]) for r in A.payer_region_summary(canon).collect()}
    regions = sorted({k[1] for k in long})
    wide = A.payer_region_wide(A.payer_region_summary(canon), regions)
    assert wide.columns == ["payer_name"] + [f"avg_price ({r})" for r in regions] + [f"cpt_count ({r})" for r in regions]
    for row in wide.collect():
        for r in regions:
            assert (row[f"avg_price ({r})"], row[f"cpt_count ({r})"]) == long.get((row["payer_name"], r), (None, None))
