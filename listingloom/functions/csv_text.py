"""Parse and format strict CSV in string columns, for tables whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    repeat,
    replace,
    size,
    transform,
    when,
)

from listingloom.functions.binding import bind

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_UNQUOTED_CELL = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_CELL = f"(?>{_QUOTED_CELL}|{_UNQUOTED_CELL})"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records with their line endings, stopping before the first malformed or incomplete one."""
    return regexp_extract_all(text, lit(rf"\G{_CELL}(?:,{_CELL})*+\r?\n"), 0)


def csv_cells(record: Column) -> Column:
    """Split a record from :func:`split_csv_records` into unquoted cells."""
    cells = regexp_extract_all(record, lit(rf"\G({_CELL})(?:,|\r?\n)"), 1)
    return transform(cells, _unquote_cell)


def format_csv_line(cells: Column, num_columns: int) -> Column:
    """Format sparse, ordered ``(position, value)`` cells as a record of ``num_columns`` cells, with no line ending."""

    def build_line(sparse_cells: Column) -> Column:
        def get_previous_position(index: Column) -> Column:
            return coalesce(get(sparse_cells, index - 1)["position"], lit(0))

        def format_cell(cell: Column, index: Column) -> Column:
            return concat(
                repeat(lit(","), cell["position"] - get_previous_position(index)),
                _quote_cell(cell["value"]),
            )

        trailing_commas = repeat(
            lit(","), num_columns - 1 - get_previous_position(size(sparse_cells))
        )
        return concat_ws("", transform(sparse_cells, format_cell), trailing_commas)

    return bind(cells, build_line)


def _quote_cell(cell: Column) -> Column:
    escaped = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike(r'[",\r\n]'), escaped).otherwise(cell)


def _unquote_cell(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
