"""Wide-format price sheets: a ``Date`` column followed by one column per ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.functions.dates import parse_iso_date
from brinkwatch.functions.numbers import finite_or_null
from brinkwatch.functions.sql import exprs

_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet files under ``path`` as input for ``unpivot_sheets``, using the file path as ``sheet_id``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS sheet_id", "value AS csv_text"
    )


def unpivot_sheets(sheets: DataFrame, fill: bool = True) -> DataFrame:
    """Unpivot each ``csv_text`` into ``(sheet_id, date, ticker, price)`` rows, forward-filling if ``fill`` is set.

    Duplicate dates keep the last line and duplicate tickers keep the first column. Forward-filling drops dates before
    the sheet's first price. Each sheet is one input row, so it is shuffled once as text and exploded in its partition.
    """
    by_sheet = sheets.repartition("sheet_id").selectExpr(
        "sheet_id", r"split(csv_text, r'\r?\n') AS lines"
    )
    lines = (
        by_sheet.selectExpr("sheet_id", "lines[0] AS header", "lines")
        .selectExpr("sheet_id", "header", "posexplode(lines) AS (line_no, line)")
        .selectExpr("*", parse_iso_date("substring_index(line, ',', 1)") + " AS date")
        .where("line_no > 0 AND date IS NOT NULL")
        .groupBy("sheet_id", "date")
        .agg(
            *exprs(
                "split(first(header), ',') AS names",
                "split(max_by(line, line_no), ',') AS cells",
            )
        )
    )
    cell = "get(cells, column_no + 1)"
    parsed_price = f"IF({cell} RLIKE r'{_DECIMAL}', try_cast({cell} AS double), NULL)"
    window = "PARTITION BY sheet_id, ticker ORDER BY column_no, date ROWS UNBOUNDED PRECEDING"
    return (
        lines.selectExpr(
            "sheet_id",
            "date",
            "cells",
            "posexplode(slice(names, 2, size(names))) AS (column_no, ticker)",
        )
        .selectExpr(
            "sheet_id", "date", "ticker", "column_no", f"{parsed_price} AS price"
        )
        .selectExpr(
            "sheet_id",
            "date",
            "ticker",
            (
                f"last({finite_or_null('price')}, true) OVER ({window}) AS price"
                if fill
                else f"{finite_or_null('price')} AS price"
            ),
            f"column_no = first(column_no) OVER ({window}) AS counts",
        )
        .where("counts")
        .withColumn(
            "first_priced",
            F.expr("min(IF(price IS NULL, NULL, date)) OVER (PARTITION BY sheet_id)"),
        )
        .where("date >= first_priced" if fill else "true")
        .selectExpr("sheet_id", "date", "ticker", "price")
    )


def build_sheet_csv(lines: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Build one ``csv_text`` per ``key`` from ``members`` in ``headers`` and the ``(date, prices)`` rows in ``lines``.

    A sheet has at most one line per calendar day.
    """
    line = (
        "concat(string(date), ',', array_join(CAST(prices AS array<string>), ',', ''))"
    )
    bodies = lines.groupBy(key).agg(
        F.expr(rf"array_join(sort_array(collect_list({line})), '\n') AS body")
    )
    return bodies.join(headers, key).selectExpr(
        key, r"concat('Date,', array_join(members, ','), '\n', body, '\n') AS csv_text"
    )
