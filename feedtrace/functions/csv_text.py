"""Parse and serialise RFC 4180 CSV in a string column.

Spark's CSV reader requires one schema for all files and renames duplicate or empty headers, while every spec and
data file here has its own header. These expressions parse any number of such files in parallel. The patterns
use possessive quantifiers only, so they run in linear time and constant stack space regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    length,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from feedtrace.functions.arrays import last_per_key, make_struct
from feedtrace.functions.text import empty_to_null, is_full_match

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_QUOTED_CONTENT}"'
# A quote opens a quoted cell only at the start of a cell, and a carriage return ends a line only before a line feed.
_RECORD = rf'(?:(?<![^,\n]){_QUOTED}|[^"\r\n]++|"|\r(?!\n))++'
_CELL_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_STRICT_CELL = rf'(?:{_QUOTED}|[^",]*+)'


def _strip_bom(body: Column) -> Column:
    return when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    content = cell.substr(lit(2), length(cell) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(cell)


def split_records(body: Column) -> Column:
    """Split CSV text into raw records, starting with the header. Empty lines are skipped."""
    return regexp_extract_all(coalesce(_strip_bom(body), lit("")), lit(_RECORD), 0)


def _split_raw_cells(csv_record: Column) -> Column:
    return regexp_extract_all(concat(csv_record, lit(",")), lit(_CELL_AND_COMMA), 1)


def split_cells(csv_record: Column) -> Column:
    """Split a record into unquoted cells; empty cells are ``''``."""
    unquoted = transform(_split_raw_cells(csv_record), _unquote)
    return when(csv_record.contains('"'), unquoted).otherwise(split(csv_record, ","))


def split_nullable_cells(csv_record: Column) -> Column:
    """Split a record into unquoted cells; an empty cell is null unless it was quoted."""
    raw_cells = when(csv_record.contains('"'), _split_raw_cells(csv_record)).otherwise(
        split(csv_record, ",")
    )
    return transform(raw_cells, lambda cell: when(cell != "", _unquote(cell)))


def is_well_quoted(csv_record: Column) -> Column:
    """Return whether every quote in a record either encloses a whole cell or is escaped (doubled) within one."""
    return ~csv_record.contains('"') | is_full_match(
        csv_record, f"{_STRICT_CELL}(?:,{_STRICT_CELL})*+"
    )


def opens_quote(line: Column) -> Column:
    """Return whether the line ends inside a quoted cell, assuming it starts a record."""
    return line.contains('"') & is_full_match(
        line, f'(?:{_STRICT_CELL},)*+"{_QUOTED_CONTENT}'
    )


def closes_quote(line: Column) -> Column:
    """Return whether the line terminates its record, assuming it starts inside a quoted cell."""
    return line.contains('"') & is_full_match(
        line, rf'{_QUOTED_CONTENT}"(?:,{_STRICT_CELL})*+\r?'
    )


def has_header(body: Column) -> Column:
    """Return whether the text contains at least one record."""
    return body.rlike(rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+(?s:.)")


def parse_header(body: Column) -> Column:
    """Return the cells of the first record without parsing the rest of the text."""
    return split_cells(regexp_extract(_strip_bom(body), _RECORD, 0))


def last_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the last header cell with this name, or null if there is none."""
    position_from_end = array_position(reverse(header), name)
    return (size(header) - nullif(position_from_end, lit(0))).cast("int")


def index_by_name(header: Column) -> Column:
    """Map each name in the header to its :func:`last_index`."""
    entries = transform(header, lambda name, index: make_struct(name=name, index=index))
    return map_from_entries(last_per_key(entries, "name"))


def last_indexes(header: Column, names: Column) -> Column:
    """Return the :func:`last_index` of each name, using hash lookups instead of scans. Names must be distinct."""
    index_pairs = map_zip_with(
        index_by_name(names),
        index_by_name(header),
        lambda _, pos, index: make_struct(at=pos, index=index),
    )
    return sort_array(
        F.filter(map_values(index_pairs), lambda pair: pair["at"].isNotNull())
    )["index"]


def cell_at(cells: Column, index: Column | int) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or the index is out of bounds."""
    return empty_to_null(get(cells, index))


def join_cells(cells: Column) -> Column:
    """Serialise cells as one CSV record. A single empty cell is quoted, since an empty line would be skipped."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(rf'[",\r\n{_BYTE_ORDER_MARK}]'), quoted).otherwise(cell)

    return coalesce(
        empty_to_null(array_join(transform(cells, quote_if_needed), ",", "")), lit('""')
    )
