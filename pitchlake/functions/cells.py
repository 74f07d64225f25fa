"""Typing of spreadsheet cells.

A cell is ``struct<text string, is_number boolean>``: a number cell carries its
decimal text ('15', '3.7'); an empty cell has NULL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_INT_TEXT = r"^[+-]?[0-9]+$"
_DEC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_space(text: Column) -> Column:
    """Text with leading and trailing Unicode white space removed."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def blank_to_null(text: Column) -> Column:
    t = strip_space(text)
    return F.when(t != "", t)


def _number_cell(cell: Column) -> Column:
    return F.coalesce(cell["is_number"], F.lit(False)) & cell["text"].isNotNull()


def _as_double(text: Column) -> Column:
    return text.try_cast("double")


def is_blank_cell(cell: Column) -> Column:
    """NULL or white-space text, or a number cell whose value is 0."""
    t = strip_space(cell["text"])
    return cell["text"].isNull() | (t == "") | (_number_cell(cell) & (F.coalesce(_as_double(cell["text"]), F.lit(1.0)) == 0))


def int_or_null(cell: Column, dtype: str = "bigint") -> Column:
    """Price-list integer: number cells truncate (0 gives NULL); text must be a signed digit string."""
    num = _as_double(cell["text"]).try_cast(dtype)
    t = strip_space(cell["text"])
    return F.when(_number_cell(cell), F.when(num != 0, num)).when(t.rlike(_INT_TEXT), t.try_cast(dtype))


def text_or_null(cell: Column) -> Column:
    """Trimmed text of any cell, NULL when empty."""
    return blank_to_null(cell["text"])


def int_or_default(cell: Column, default: int = 0, dtype: str = "int") -> Column:
    """History integer: number cells truncate; signed digit text parses; anything else gives ``default``."""
    num = _as_double(cell["text"]).try_cast(dtype)
    t = strip_space(cell["text"])
    value = F.when(_number_cell(cell), num).when(t.rlike(_INT_TEXT), t.try_cast(dtype))
    return F.coalesce(value, F.lit(default).cast(dtype))


def double_or_default(cell: Column, default: float = 6.0) -> Column:
    """History decimal: number cells keep their value; plain '.' decimals parse; else ``default``."""
    t = strip_space(cell["text"])
    value = F.when(_number_cell(cell), _as_double(cell["text"])).when(t.rlike(_DEC_TEXT), _as_double(t))
    return F.coalesce(value, F.lit(float(default)))
