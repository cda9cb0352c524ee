"""Column expressions for parsing the scraper's CSV dialect.

Cells are comma-delimited and may be wrapped in double quotes, which are escaped by doubling.
Backslashes, and quotes inside an unquoted cell, are literal characters. Lines end in LF or CRLF.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and prevent stack overflows, regardless of cell length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:"{_QUOTED_TEXT}"?)?+'
_CELL_IN_FILE = rf"{_QUOTED_PART}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+)(?:\r?\n|\z)"
_PROPERLY_CLOSED = rf'"{_QUOTED_TEXT}"(?=,|\r?\n|\z)'
_CELL_IN_LINE = r'(?:"(?:[^"\r\n]++|\r(?!\n)|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_REPAIRED_CELL = rf"(?>{_PROPERLY_CLOSED}|{_CELL_IN_LINE})"
_REPAIRED_RECORD = rf"({_REPAIRED_CELL}(?:,{_REPAIRED_CELL})*+)(?:\r?\n|\z)"
_CELL_AFTER_COMMA = rf",({_QUOTED_PART}[^,]*+)"


def split_records(text: Column | str, multiline: Column) -> Column:
    """Split file contents into records, header first, dropping empty lines and any byte order mark.

    When ``multiline`` is false, a newline terminates the record even inside quotes, so an
    unbalanced quote cannot corrupt subsequent records.
    """
    content = ltrim(text, lit(_BYTE_ORDER_MARK))
    records = when(multiline, regexp_extract_all(content, lit(_RECORD), 1)).otherwise(
        split(replace(content, lit("\r\n"), lit("\n")), "\n")
    )
    return array_remove(records, "")


def rejoin_records(text: Column | str) -> Column:
    """Split a file expected to have one record per line, rejoining records broken by a quoted newline.

    A quoted cell spans lines only if its closing quote is followed by a comma, a newline or the end
    of the file. Any other quote is treated as malformed, and its record ends at the end of the line.
    """
    content = ltrim(text, lit(_BYTE_ORDER_MARK))
    return array_remove(regexp_extract_all(content, lit(_REPAIRED_RECORD), 1), "")


def split_cells(record: Column | str) -> Column:
    """Split a record into cells, unquoting them but preserving whitespace."""
    cells = regexp_extract_all(concat(lit(","), record), lit(_CELL_AFTER_COMMA), 1)
    return transform(cells, _unquote)


def _unquote(cell: Column) -> Column:
    inner_text = substr(cell, lit(2), length(cell) - 2)
    quoted_text = regexp_extract(cell, rf'\A"({_QUOTED_TEXT})', 1)
    suffix = regexp_extract(cell, rf"(?s)\A{_QUOTED_PART}(.*)", 1)
    return (
        when(~cell.startswith('"'), cell)
        .when(cell.endswith('"') & ~inner_text.contains('"'), inner_text)
        .otherwise(concat(replace(quoted_text, lit('""'), lit('"')), suffix))
    )
