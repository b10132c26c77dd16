"""Read and parse workbook sheets, represented as rows of ``sheet``, ``row_no`` and a string array of ``cells``."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, posexplode, when

from claimcohorts.functions.text import to_snake_case
from claimcohorts.operators.joins import lookup_join

HEADER_ROW = 1


def read_csv_sheets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read CSV files with headers, given a mapping of sheet name to path. All cells are read as strings.

    Only the header's position matters, so all data rows share the next row number.
    """

    def read_sheet(sheet: str, path: str) -> DataFrame:
        csv_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
        header_df = spark.range(1).select(
            lit(HEADER_ROW).alias("row_no"), lit(csv_df.columns).alias("cells")
        )
        data_df = csv_df.select(lit(HEADER_ROW + 1), array("*"))
        return header_df.union(data_df).select(
            lit(sheet).alias("sheet"), "row_no", "cells"
        )

    return reduce(
        DataFrame.union, (read_sheet(sheet, path) for sheet, path in paths.items())
    )


def stack_sheets(sheets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract ``columns`` by header name from every data row and add ``source_sheet``.

    Column order may vary between sheets. Headers are matched in snake case, using the first occurrence
    of any duplicate. A value is null if the sheet lacks the header or the row has too few cells.
    """
    header_df = sheets.where(col("row_no") == HEADER_ROW).select(
        "sheet", posexplode("cells")
    )
    positions = (
        header_df.select("sheet", "pos", to_snake_case(col("col")).alias("header"))
        .groupBy("sheet")
        .agg(
            *(
                F.min(when(col("header") == column, col("pos"))).alias(f"{column}_at")
                for column in columns
            )
        )
    )
    data_df = sheets.where(col("row_no") > HEADER_ROW)
    return lookup_join(data_df, positions, ["sheet"], "left").select(
        *(get("cells", col(f"{column}_at")).alias(column) for column in columns),
        col("sheet").alias("source_sheet"),
    )
