"""Split CSV records into cells and parse cells into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schema import MONEY, TEXT, TIMESTAMP

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"

# Capture one comma-terminated cell without its enclosing quotes. Possessive quantifiers never backtrack,
# so cells of any length match in linear time and constant stack space.
_CELL_PATTERN = r'\G"?((?<=")(?:[^"]++|"")*+(?=",)|[^,]*+)"?,'


def parse_cell(text: Column, data_type: str) -> Column:
    """Cast a cell to `data_type`, returning null if it is malformed or overflows.

    A plain cast is too lenient for two types: it would accept 1.239 as an amount and "2018" as a timestamp.
    """
    if data_type == MONEY:
        return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))
    if data_type == TIMESTAMP:
        has_seconds = F.substring(text, len("yyyy-MM-dd HH:mm:"), 1) == ":"
        return F.when(has_seconds, text.try_cast(TIMESTAMP))
    return text if data_type == TEXT else text.try_cast(data_type)


def split_record(record: Column) -> Column:
    """Split a CSV record into cells to be unescaped with `cell_text`. Records without quotes use a plain split."""
    regex_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    return F.when(record.contains('"'), regex_cells).otherwise(F.split(record, ","))


def cell_text(cell: Column) -> Column:
    """Unescape doubled quotes in a cell from `split_record`, returning null if the cell is empty."""
    return F.when(cell != "", F.replace(cell, F.lit('""'), F.lit('"')))
