"""Folders of exported sheets with differing headers, as one table.

Exports lie in ``<folder>/workbook=<name>/sheet=<name>/`` as CSV files with a
header, the layout of a table partitioned by workbook and sheet. A large sheet
may consist of several files. Sheets with the same header are read together, so
the plan grows with the number of different headers, not of sheets. All values
are text.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from deskflow.plans.exports import union_by_name, union_by_position
from deskflow.sources.files import read_csv
from deskflow.sources.paths import list_names


def _parts(spark: SparkSession, folder: str, key: str) -> list[str]:
    return sorted(name for name in list_names(spark, folder) if name.startswith(f"{key}="))


def _sheet_path(spark: SparkSession, workbook: str, sheet: str | int) -> str:
    names = _parts(spark, workbook, "sheet")
    found = names[sheet:][:1] if isinstance(sheet, int) else [n for n in names if unquote(n) == f"sheet={sheet}"]
    if not found:
        raise ValueError(f"{workbook} has no sheet {sheet!r}")
    return f"{workbook}/{found[0]}"


def _sheets(spark: SparkSession, folder: str, sheet: str | int) -> list[DataFrame]:
    """A table for each header, that of the last workbook at the end."""
    by_header: dict[tuple[str, ...], list[str]] = {}
    for name in _parts(spark, folder, "workbook"):
        path = _sheet_path(spark, f"{folder}/{name}", sheet)
        header = tuple(read_csv(spark, path).columns)
        by_header[header] = [*by_header.pop(header, []), path]
    if not by_header:
        raise ValueError(f"{folder} holds no workbook")
    return [read_csv(spark, paths, ", ".join(f"`{c}` STRING" for c in header)) for header, paths in by_header.items()]


def sheets_by_name(spark: SparkSession, folder: str, sheet: str | int = 0) -> DataFrame:
    """One sheet, by name or position, of every workbook in a folder, stacked by
    header name. A column that a sheet lacks is null there; a workbook without
    the sheet is an error."""
    return union_by_name(_sheets(spark, folder, sheet))


def sheets_by_position(spark: SparkSession, folder: str, sheet: str | int = 0) -> DataFrame:
    """The same, stacked by column position under the last workbook's header."""
    return union_by_position(_sheets(spark, folder, sheet))
