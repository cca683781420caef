"""Parse CSV documents stored in a column, where Spark's file reader cannot be used.

The regexes use possessive quantifiers to prevent backtracking, so they run in linear time and are safe on very
long cells.
"""

from cohortline.functions.sql import literal

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = literal(rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+")
_CELL_AFTER_COMMA = literal(rf",({_CELL})")
_UNCLOSED_QUOTE_LINE = literal(
    rf'\A\uFEFF?+(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'
)
_QUOTED_CELL = literal(rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*+)')


def is_utf8(content: str) -> str:
    """Check whether the content is valid UTF-8."""
    return f"is_valid_utf8(string({content}))"


def decoded(content: str) -> str:
    """Decode as UTF-8 and strip the BOM. If any byte is invalid, decode the entire content as Latin-1 instead."""
    without_bom = f"IF(substring({content}, 1, 3) = X'EFBBBF', substring({content}, 4), {content})"
    return f"IF({is_utf8(content)}, string({without_bom}), decode({content}, 'ISO-8859-1'))"


def ends_in_quotes(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted cell."""
    return f"""(contains({line}, '"') AND {line} RLIKE {_UNCLOSED_QUOTE_LINE})"""


def records(text: str) -> str:
    """Split a document into an array of records, header first. Quoted cells may span lines; empty lines are skipped."""
    return f"regexp_extract_all({text}, {_RECORD}, 0)"


def first_record(text: str) -> str:
    """Return the document's header record, or an empty string if it has none."""
    return f"regexp_extract({text}, {_RECORD}, 0)"


def split_cells(record: str) -> str:
    """Split a record into an array of cells, unquoted but not trimmed."""
    quoted_text, suffix = (
        f"regexp_extract(_cell, {_QUOTED_CELL}, {group})" for group in (1, 2)
    )
    unquoted = f"""IF(startswith(_cell, '"'), replace({quoted_text}, '""', '"') || {suffix}, _cell)"""
    quote_aware_split = f"transform(regexp_extract_all(',' || {record}, {_CELL_AFTER_COMMA}, 1), _cell -> {unquoted})"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ',', -1))"""
