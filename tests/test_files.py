"""File readers and writers on small made-up files with awkward content."""

import io
import os
import tempfile
import zipfile

from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from pricewise.operators.cleaning import drop_unnamed_columns
from pricewise.plans.files import csv_round_trip
from pricewise.sources.csv import read_csv_text, read_csv_typed, write_csv
from pricewise.sources.files import read_declared_encodings, read_files_by_name, read_named_objects
from pyspark.sql import types as T

# Made-up price rows with quotes, line breaks, padding, accents and leading zeros.
TRICKY = [
    ("1", 'MRI "brain"', "  padded  ", "00100", "12.50"),
    ("2", "line one\nline two", "Pré-op", "0042T", None),
    ("3", "comma, inside", "N/A", "J1234", "1,200"),
    ("4", "", "tab\tinside", "00042", " 7 "),
]
COLS = ["id", "description", "note", "code", "price"]


def _df(spark):
    return spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in COLS))


def test_csv_round_trip_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    got = {r["id"]: tuple(r) for r in csv_round_trip(_df(spark), folder).collect()}
    assert got["1"] == ("1", 'MRI "brain"', "  padded  ", "00100", "12.50")
    assert got["2"] == ("2", "line one\nline two", "Pré-op", "0042T", None)
    # tokens that mean "missing" and empty text read back as NULL
    assert got["3"] == ("3", "comma, inside", None, "J1234", "1,200")
    assert got["4"] == ("4", None, "tab\tinside", "00042", " 7 ")


def test_csv_round_trip_of_a_large_table_uses_several_files(spark):
    folder = tempfile.mkdtemp(prefix="round-") + "/csv"
    back = csv_round_trip(spark.range(0, 60_000, 1, 1).select("id", F.lit("a\nb").alias("text")), folder)
    assert len(back.inputFiles()) == 2
    assert back.where("text = 'a\nb'").select("id").distinct().count() == 60_000


def test_latin1_files_keep_accents(spark):
    root = tempfile.mkdtemp(prefix="enc-")
    latin = os.path.join(root, "latin.csv")
    utf = os.path.join(root, "utf.csv")
    with open(latin, "wb") as fh:
        fh.write("id,description\n1,Pré-op café\n".encode("latin-1"))
    with open(utf, "wb") as fh:
        fh.write("id,description\n2,Señal ✓\n".encode("utf-8"))
    got = {r["id"]: r["description"] for r in read_declared_encodings(spark, [(latin, "ISO-8859-1"), (utf, None)]).collect()}
    assert got == {"1": "Pré-op café", "2": "Señal ✓"}


def test_files_with_different_column_orders_stack_by_name(spark):
    root = tempfile.mkdtemp(prefix="order-")
    a, b = os.path.join(root, "a.csv"), os.path.join(root, "b.csv")
    with open(a, "w") as fh:
        fh.write("id,hospital_name,code\n1,Alpha,00100\n")
    with open(b, "w") as fh:
        fh.write("code,id\n0042T,2\n")
    got = sorted(tuple(r) for r in read_files_by_name(spark, [a, b]).select("id", "hospital_name", "code").collect())
    assert got == [("1", "Alpha", "00100"), ("2", None, "0042T")]


def test_files_with_a_header_of_their_own_are_opened_once(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("id,code\n1,00100\n")
    (tmp_path / "b.csv").write_text("code,id\n0042T,2\n")
    opened, read = [], DataFrameReader.csv
    monkeypatch.setattr(DataFrameReader, "csv", lambda self, path, *a, **k: opened.append(path) or read(self, path, *a, **k))
    got = read_files_by_name(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    assert sorted(tuple(r) for r in got.select("id", "code").collect()) == [("1", "00100"), ("2", "0042T")]
    assert len(opened) == 2


def test_blank_headers_are_dropped(spark):
    root = tempfile.mkdtemp(prefix="blank-")
    p = os.path.join(root, "x.csv")
    with open(p, "w") as fh:
        fh.write('id,,name,"",Unnamed: 4\n1,junk,A,more,x\n')
    df = drop_unnamed_columns(read_csv_text(spark, p))
    assert df.columns == ["id", "name"]
    assert df.count() == 1


def test_typed_read_pins_codes_and_prices_as_text(spark):
    folder = tempfile.mkdtemp(prefix="typed-") + "/out"
    write_csv(spark.createDataFrame([("1", "00100", "12.50"), ("2", "0042T", "7")], "id string, code string, price string"), folder)
    df = read_csv_typed(spark, folder, {"code": T.StringType(), "price": T.StringType()})
    types = dict(df.dtypes)
    assert types["id"] == "int" and types["code"] == "string" and types["price"] == "string"
    assert sorted(r["code"] for r in df.collect()) == ["00100", "0042T"]


def test_large_tables_are_written_as_many_small_files(spark):
    folder = tempfile.mkdtemp(prefix="parts-") + "/csv"
    rows = spark.range(0, 120_000, 1, 1).select(F.col("id").cast("string"), F.lit("line\nbreak").alias("text"))
    write_csv(rows, folder)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 3
    back = read_csv_text(spark, folder)
    assert back.where("text = 'line\nbreak'").select("id").distinct().count() == 120_000


def test_named_objects_from_a_container(spark):
    root = tempfile.mkdtemp(prefix="container-")
    write_csv(_df(spark).where("id = '1'"), f"{root}/miami.csv")
    write_csv(_df(spark).where("id = '2'"), f"{root}/tampa.csv")
    got = read_named_objects(spark, f"file://{root}", {"Miami": "miami.csv", "Tampa": "tampa.csv"})
    assert sorted((r["source_key"], r["id"]) for r in got.collect()) == [("Miami", "1"), ("Tampa", "2")]


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId7"/>'
            f'<sheet name="T" sheetId="2" r:id="rId8"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{pkg}"><Relationship Id="rId8" Target="worksheets/other.xml"/>'
            f'<Relationship Id="rId7" Target="worksheets/first.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/first.xml", f'<worksheet xmlns="{main}"><sheetData>{rows_xml}</sheetData></worksheet>')
        zf.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>')
        sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
    return buf.getvalue()
