"""Column expressions for lines of an article dump.

A well-formed dump line is an envelope of fixed width around a title and a text::

    <entry><title>TITLE</title><text>TEXT</text></entry>;

The title starts after the opening envelope and ends at the first delimiter; the
text starts after that delimiter and ends before the closing envelope.  Nothing is
trimmed or decoded: entities stay encoded and a second delimiter stays in the text.
All positions count code points, as Spark's string functions do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the title and the text of a dump line.
DELIMITER = "</title><text>"
# Width of the opening envelope "<entry><title>" and of the closing envelope "</text></entry>;".
HEAD_WIDTH = 14
TAIL_WIDTH = 16

# Reasons a dump line cannot be parsed, in the order they are checked.
NO_DELIMITER = "no_delimiter"
DELIMITER_TOO_EARLY = "delimiter_too_early"
TOO_SHORT = "too_short"


def delimiter_position(value: Column) -> Column:
    """1-based code-point position of the first delimiter, 0 when absent."""
    return F.instr(value, DELIMITER)


def _text_length(value: Column, pos: Column, tail: int) -> Column:
    return F.length(value) - F.lit(tail) - pos - F.lit(len(DELIMITER)) + F.lit(1)


def is_valid(value: Column, head: int = HEAD_WIDTH, tail: int = TAIL_WIDTH) -> Column:
    """True when the line holds a delimiter after the opening envelope and room for the closing one."""
    pos = delimiter_position(value)
    return (pos >= F.lit(head + 1)) & (_text_length(value, pos, tail) >= F.lit(0))


def title(value: Column, head: int = HEAD_WIDTH) -> Column:
    """The title: code points after the opening envelope up to the first delimiter."""
    pos = delimiter_position(value)
    return F.substring(value, F.lit(head + 1), pos - F.lit(head + 1))


def text(value: Column, tail: int = TAIL_WIDTH) -> Column:
    """The text: code points after the first delimiter up to the closing envelope."""
    pos = delimiter_position(value)
    return F.substring(value, pos + F.lit(len(DELIMITER)), _text_length(value, pos, tail))


def invalid_reason(value: Column, head: int = HEAD_WIDTH, tail: int = TAIL_WIDTH) -> Column:
    """Why a line cannot be parsed, or null for a valid line."""
    pos = delimiter_position(value)
    return (
        F.when(pos == 0, F.lit(NO_DELIMITER))
        .when(pos < F.lit(head + 1), F.lit(DELIMITER_TOO_EARLY))
        .when(_text_length(value, pos, tail) < 0, F.lit(TOO_SHORT))
    )
