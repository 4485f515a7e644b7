"""Published files whose headers differ, brought to the landed schemas by name.

Files are read as rows of cells first. The first row of each file is its
header; it decides which layout the file has and where each field stands. So
any number of files takes one pass, without a job per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.session import broadcast_if_small, landed
from pricewise.sources.csv import EMPTY_MARK, java_encoding
from pricewise.sources.tables import CHARGE_EXTRACTS, CHARGE_LINES, CODE_SLOTS

#: Cells that are read of each row of a CSV file.
MAX_COLUMNS = 64


@dataclass(frozen=True)
class Layout:
    """Where the fields of a landed table stand in a file.

    ``headers`` gives each field's header, as :func:`folded` writes it. A file
    has the layout if it has all of them but for ``optional`` fields.
    """

    name: str
    headers: dict[str, str]
    schema: T.StructType
    optional: frozenset[str] = frozenset()


#: A line per service, payer and plan; the hospital is that of the file.
TALL = Layout(
    "tall",
    {c: c for c in ("file_id", "line_no", "description", "setting", "payer_name", "plan_name")}
    | {"standard_charge_negotiated_dollar": "standard_charge|negotiated_dollar"}
    | {f"code_{n}": f"code|{n}" for n in range(1, CODE_SLOTS + 1)}
    | {f"code_{n}_type": f"code|{n}|type" for n in range(1, CODE_SLOTS + 1)},
    CHARGE_LINES,
    frozenset(f"code_{n}{end}" for n in range(2, CODE_SLOTS + 1) for end in ("", "_type")),
)

#: The spreadsheet layout of health systems, with a hospital in each row.
EXTRACT = Layout(
    "extract",
    {c: c for c in ("file_id", "row_number", "hospital_name", "description", "payer_name", "plan_name", "negotiated_price", "cpt_code", "code_type")}
    | {"in_out_patient": "in/out_patient"},
    CHARGE_EXTRACTS,
)

LAYOUTS = (TALL, EXTRACT)


def folded(header: Column) -> Column:
    """A header in lower case, with ``_`` for spaces and none around ``|``."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(header)), r"\s*\|\s*", "|"), r"\s+", "_")


def read_cells(spark: SparkSession, path: str, encoding: str | None = "UTF-8") -> DataFrame:
    """``path``, ``row_no`` (rising within a file) and ``cells`` of each row of all CSV files under ``path``.

    The header is a row like others. Texts stay as they are: only a field
    without anything in it is NULL. Quoted line breaks are kept, so each file
    is read by one task.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(MAX_COLUMNS)])
    rows = (
        spark.read.schema(schema).option("header", False).option("escape", '"').option("multiLine", True).option("emptyValue", EMPTY_MARK)
        .option("encoding", java_encoding(encoding)).option("recursiveFileLookup", True).csv(path)
    )
    cell = lambda c: F.when(c == EMPTY_MARK, "").otherwise(c)
    return rows.select(
        F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("row_no"), F.transform(F.array(*schema.names), cell).alias("cells")
    )


def rows_by_layout(cells: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows of each layout under their landed schema, and the files without one.

    ``cells`` is read several times and its row numbers must stay: land it
    first. Fields that a file lacks are NULL. The second result has ``path``
    and ``header`` of each file whose header fits no layout.
    """
    # Only numbers are grouped: an aggregate that carries the cells would sort all rows with them.
    first = broadcast_if_small(cells.groupBy("path").agg(F.min("row_no").alias("row_no")))
    first = cells.join(first, ["path", "row_no"]).select("path", F.col("row_no").alias("header_no"), F.col("cells").alias("header"))
    names = F.transform("header", folded)
    fits, places = F.lit(None).cast("string"), F.lit(None).cast("array<int>")
    for layout in reversed(LAYOUTS):
        place = {field: F.array_position(names, F.lit(header)).cast("int") for field, header in layout.headers.items()}
        whole = F.least(*[p for field, p in place.items() if field not in layout.optional]) > 0
        fits = F.when(whole, F.lit(layout.name)).otherwise(fits)
        places = F.when(whole, F.array(*place.values())).otherwise(places)
    files = landed(first.select("path", "header_no", "header", fits.alias("layout"), places.alias("places")), "file-layouts")

    known = broadcast_if_small(files.where("layout is not null").drop("header"), 20_000)
    rows = cells.join(known, "path").where("row_no > header_no")

    def of(layout: Layout) -> DataFrame:
        at = {field: F.get("cells", F.get("places", F.lit(i)) - 1) for i, field in enumerate(layout.headers)}
        own = [at.get(f.name, F.lit(None).cast("string")).try_cast(f.dataType).alias(f.name) for f in layout.schema.fields]
        return rows.where(F.col("layout") == layout.name).select(*own)

    return {layout.name: of(layout) for layout in LAYOUTS}, files.where("layout is null").select("path", "header")
