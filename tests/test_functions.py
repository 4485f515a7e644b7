"""Column expressions on hand-picked edge values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricewise.functions.codes import cpt_code, cpt_slot, pad_code
from pricewise.functions.prices import parse_price, round2
from pricewise.functions.text import fold_text, strip_ws
from pricewise.operators.cleaning import normalize_setting, safe_name, sanitize_columns


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_price_accepts_plain_numbers(spark):
    got = one_col(spark, [" 12.5 ", "1e3", ".5", "-3", "4.", "1E+2", "\t7 "], parse_price)
    assert got == [Decimal("12.5"), Decimal("1000"), Decimal("0.5"), Decimal("-3"), Decimal("4"), Decimal("100"), Decimal("7")]


def test_parse_price_rejects_everything_else(spark):
    bad = ["$5", "1,200", "12d", "NaN", "inf", "", "N/A", "see contract", "0x1p3", "1e12", "100000000000000", None, "１２"]
    assert one_col(spark, bad, parse_price) == [None] * len(bad)


def test_parse_price_rounds_to_six_decimals(spark):
    assert one_col(spark, ["1.0000005", "1.00000049"], parse_price) == [Decimal("1.000001"), Decimal("1.000000")]


def test_round2_ties_to_even_on_cents(spark):
    got = one_col(spark, [0.125, 1.005, 1.015, 10.005, 0.545], round2, "double")
    assert got == [0.12, 1.0, 1.01, 10.01, 0.55]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    got = one_col(spark, ["\tAcme\n", " Acme Co 　", "A  B", None], strip_ws)
    assert got == ["Acme", "Acme Co", "A  B", None]


def test_fold_text(spark):
    assert one_col(spark, ["  MRI   Brain\tScan ", "Pré-OP"], fold_text) == ["mri brain scan", "pré-op"]


def test_normalize_setting_changes_only_two_spellings(spark):
    got = one_col(spark, ["Inpatient", "Outpatient", "INPATIENT", "Both", "IP", None], normalize_setting)
    assert got == ["inpatient", "outpatient", "INPATIENT", "Both", "IP", None]


def test_cpt_slot_first_match_wins_even_without_code(spark):
    rows = [
        ("11111", "CPT", "22222", "CPT"),  # both slots CPT
        ("H1", "HCPCS", "22222", "CPT"),  # slot 2 only
        ("H1", "HCPCS", "R1", "RC"),  # neither
        (None, "CPT", "22222", "CPT"),  # first CPT slot has no code
        ("33333", "cpt", None, None),  # lower-case type does not count
    ]
    df = spark.createDataFrame(
        [r + (None, None, None, None) for r in rows],
        "code_1 string, code_1_type string, code_2 string, code_2_type string, "
        "code_3 string, code_3_type string, code_4 string, code_4_type string",
    )
    got = [(r[0], r[1]) for r in df.select(cpt_slot(), cpt_code()).collect()]
    assert got == [(1, "11111"), (2, "22222"), (None, None), (1, None), (None, None)]


def test_pad_code(spark):
    assert one_col(spark, ["42", "0042T", "470", "99213", " 7"], pad_code) == ["00042", "0042T", "00470", "99213", " 7"]


def test_safe_names_and_collisions(spark):
    assert safe_name("Unnamed: 0") == "Unnamed:_0"
    assert safe_name("Gross Charge (USD)") == "Gross_Charge__USD_"
    assert safe_name("a/b|c") == "a/b|c"
    df = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        sanitize_columns(df)


def test_export_writes_nothing_for_no_rows(spark):
    import os
    import tempfile

    from pricewise.sources.csv import export_rows

    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    df = spark.createDataFrame([("a", 1)], "x string, y int")
    assert export_rows(df.where("y > 5"), folder) == 0
    assert not os.path.exists(folder)
    assert export_rows(df, folder) == 1
