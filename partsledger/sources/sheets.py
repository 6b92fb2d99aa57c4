"""Bulk sheets: folders of CSV files whose columns are read by position.

Every file has a header line. Cells are read as text and typed with
``try_cast``, so one bad cell makes that value NULL instead of failing the
job; blank cells are NULL and therefore change nothing. Each row keeps the
file it came from and its row number, because a later row of a sheet
overrides an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Positional layouts of the four kinds of sheet, as (column name, type).
VENDOR_PRICE_LAYOUT = (
    ("vendor", "string"), ("brand", "string"), ("part_number", "string"), ("name", "string"),
    ("weight", "decimal(14,3)"), ("length", "decimal(14,3)"), ("width", "decimal(14,3)"),
    ("height", "decimal(14,3)"), ("lead_time", "int"), ("qty_multiple", "double"), ("price", "decimal(18,4)"),
    ("map_price", "decimal(18,2)"), ("vendor_product_name", "string"), ("vendor_product_code", "string"),
    ("upc", "string"),
)
NEW_PRODUCT_LAYOUT = (
    ("vendor", "string"), ("brand", "string"), ("part_number", "string"), ("name", "string"),
    ("weight", "decimal(14,3)"), ("length", "decimal(14,3)"), ("width", "decimal(14,3)"),
    ("height", "decimal(14,3)"), ("unused_8", "string"), ("unused_9", "string"), ("qty_box", "decimal(14,3)"),
    ("price", "decimal(18,4)"), ("map_price", "decimal(18,2)"), ("unused_13", "string"), ("barcode", "string"),
)
PACKAGE_QTY_LAYOUT = (("rule_name", "string"), ("qty_multiple", "double"))
LISTING_PRICE_LAYOUT = (("sku", "string"), ("price", "decimal(18,2)"))


def scan_sheets(spark: SparkSession, path: str | Sequence[str],
                layout: Sequence[tuple[str, str]]) -> DataFrame:
    """Reads sheet files by position (a trailing ``row_no`` column is kept when
    present), skipping headers, with blank cells as NULL."""
    names = [n for n, _ in layout] + ["row_no"]
    schema = StructType([StructField(n, StringType(), True) for n in names])
    raw = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
           # Cells hold inch marks, which a sheet doubles, and line breaks.
           .option("escape", '"').option("multiLine", True)
           .csv(path if isinstance(path, str) else list(path))
           .withColumn("_file", F.col("_metadata.file_path")))
    return sheet_frame(raw, layout)


def sheet_frame(raw: DataFrame, layout: Sequence[tuple[str, str]]) -> DataFrame:
    """Types a text sheet: blank and 'None' cells become NULL, values are cast
    with ``try_cast``; ``row_no`` orders rows within a file."""
    def cell(name: str, dtype: str):
        blank = (F.trim(F.col(name)) == "") | (F.col(name) == "None")
        text = F.when(~blank, F.col(name))
        return text if dtype == "string" else F.trim(text).try_cast(dtype)
    file_col = F.col("_file") if "_file" in raw.columns else F.lit("")
    row_no = F.monotonically_increasing_id()  # rows of a file stay in order
    if "row_no" in raw.columns:
        row_no = F.coalesce(F.col("row_no").try_cast("bigint"), row_no)
    return raw.select(*[cell(n, t).alias(n) for n, t in layout], file_col.alias("file"), row_no.alias("row_no"))
