"""Parse pay statements such as ``$85,000 - $105,000 per year`` or ``$24.50 per hour``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    substring_index,
    transform,
    when,
)

# 52 weeks of 40 hours.
HOURS_PER_YEAR = 2080

_AMOUNT = r"\$(\d++(?:,\d{3})*+(?:\.\d++)?)"
_STATEMENT = rf"{_AMOUNT}(?:(?: - | to ){_AMOUNT})? per (?:year|hour)"


def pay_statement(text: Column | str) -> Column:
    """Extract the first pay statement from text, or null if there is none. Amounts without a unit are ignored."""
    return regexp_substr(text, lit(_STATEMENT))


def pay_unit(statement: Column | str) -> Column:
    """Extract the unit of a pay statement: ``year`` or ``hour``."""
    return substring_index(statement, " ", -1)


def annualize_amounts(statement: Column | str) -> Column:
    """Extract a statement's one or two amounts and convert them to annual pay."""
    periods_per_year = when(pay_unit(statement) == "hour", HOURS_PER_YEAR).otherwise(1)
    amounts = regexp_extract_all(replace(statement, lit(",")), lit(_AMOUNT), 1)
    return transform(amounts, lambda amount: amount.cast("double") * periods_per_year)
