"""Target population: member ids listed in the campaign's workbooks.

Workbooks arrive as one row per non-empty cell (see ``sources.workbooks`` for
reading ``.xlsx`` files into that shape). The id column of each file is found
by its header on the first sheet, 'EXID' in any case and with any padding, in
whatever position it sits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.ids import canonical_id, number_cell_id, trim_ws

ID_HEADER = "EXID"


def id_columns(cells: DataFrame, header: str = ID_HEADER) -> DataFrame:
    """Per file, the column whose first-sheet header reads ``header``. Output: pop_file, id_col."""
    head = cells.where((F.col("sheet_no") == 1) & (F.col("row_no") == 1))
    found = head.where(F.upper(trim_ws("text_value")) == header)
    return found.groupBy("pop_file").agg(F.min("col_no").alias("id_col"))


def cell_id(cell_type_col: str = "cell_type") -> F.Column:
    """Canonical id of a cell: numbers truncated to integer text, text cleaned as any id."""
    return (F.when(F.col(cell_type_col) == "n", number_cell_id("number_value"))
            .otherwise(canonical_id("text_value")))


def workbook_id_cells(cells: DataFrame, header: str = ID_HEADER, keep_raw: bool = False) -> DataFrame:
    """One row per id cell below the header on sheet 1, with its canonical id.

    Output: pop_folder, pop_file, row_no, member_id (NULL when unreadable);
    with ``keep_raw`` also cell_type, text_value, number_value.
    """
    ids = id_columns(cells, header)
    body = cells.where((F.col("sheet_no") == 1) & (F.col("row_no") >= 2))
    joined = body.join(ids, (body.pop_file == ids.pop_file) & (body.col_no == ids.id_col), "left_semi")
    out = [F.col("pop_folder"), F.col("pop_file"), F.col("row_no"), cell_id().alias("member_id")]
    if keep_raw:
        out += [F.col("cell_type"), F.col("text_value"), F.col("number_value")]
    return joined.select(*out)


def target_population(id_cells: DataFrame, folder: str) -> DataFrame:
    """Distinct non-null canonical ids of one folder's workbooks. Output: member_id."""
    return (id_cells.where((F.col("pop_folder") == folder) & F.col("member_id").isNotNull())
            .select("member_id").distinct())


def normalize_headers(df: DataFrame) -> DataFrame:
    """Upper-case every column name (trimmed), so an id header is found in any case."""
    return df.toDF(*[c.strip().upper() for c in df.columns])


def population_from_table(df: DataFrame, folder: str, file: str, header: str = ID_HEADER) -> DataFrame:
    """Target ids of a population given as a table (CSV or Parquet with a header row) instead of a workbook.

    Headers are compared case-insensitively and trimmed; the id column may hold
    numbers or text. Output: pop_folder, pop_file, member_id (NULL when
    unreadable), ready for ``target_population``.
    """
    from pyspark.sql import types as T
    named = normalize_headers(df)
    if header not in named.columns:
        raise ValueError(f"no {header} column in {file}")
    dtype = named.schema[header].dataType
    value = F.col(header)
    ids = number_cell_id(value) if isinstance(dtype, (T.FloatType, T.DoubleType)) else canonical_id(value)
    return named.select(F.lit(folder).alias("pop_folder"), F.lit(file).alias("pop_file"), ids.alias("member_id"))
