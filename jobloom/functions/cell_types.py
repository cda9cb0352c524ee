"""Type inference and casting for CSV cells."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

from jobloom.functions.times import parse_date, parse_instant

# Bit flag for each type, most specific first. "integer" allows any number of digits.
_TYPE_BITS = {
    "bigint": 1,
    "integer": 2,
    "double": 4,
    "boolean": 8,
    "date": 16,
    "timestamp": 32,
}


def _type_mask(*type_names: str) -> int:
    return sum(_TYPE_BITS[name] for name in type_names)


def compatible_type_mask(cell: Column) -> Column:
    """Return a bitmask of a cell's compatible types for aggregation with ``bit_and``, or null if the cell is empty."""
    return (
        when(cell.isNull() | (cell == ""), None)
        .when(cell.rlike(r"\A-?\d{1,18}\z"), _type_mask("bigint", "integer", "double"))
        .when(cell.rlike(r"\A-?\d++\z"), _type_mask("integer", "double"))
        .when(cell.rlike(r"\A-?\d++\.\d++\z"), _type_mask("double"))
        .when(cell.rlike(r"(?i)\A(?:true|false)\z"), _type_mask("boolean"))
        .when(parse_date(cell).isNotNull(), _type_mask("date", "timestamp"))
        .when(parse_instant(cell).isNotNull(), _type_mask("timestamp"))
        .otherwise(0)
    )


def most_specific_type(mask: Column, whole_numbers: str = "bigint") -> Column:
    """Return the name of the most specific type in a bitmask, falling back to ``string``."""
    type_names = (whole_numbers, "double", "boolean", "date", "timestamp")
    return coalesce(
        *(when(mask.bitwiseAND(_TYPE_BITS[name]) != 0, name) for name in type_names),
        lit("string")
    )


def cast_cell(cell: Column, type_name: str) -> Column:
    """Cast a cell to a compatible type. Dates cast to timestamps become midnight UTC."""
    if type_name == "timestamp":
        return coalesce(
            parse_instant(cell), parse_instant(concat(cell, lit(" 00:00:00")))
        )
    return cell.cast(type_name)
