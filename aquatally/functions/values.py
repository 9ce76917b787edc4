"""SQL helpers and parsers for raw source values: missing-value markers, numbers and dates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquatally.vocabulary import MISSING_MARKERS

_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_ISO_DATE_PATTERN = r"\A(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/((?:19|20)[0-9]{2})\z"


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Render a string as an escaped SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Iterable[str]) -> str:
    """Render strings as comma-separated SQL literals."""
    return ", ".join(map(sql_text, values))


def is_one_of(name: str, values: Iterable[str]) -> Column:
    """Check whether a column is in ``values``. Null yields false, so negating keeps null rows."""
    column = quote_identifier(name)
    literals = sql_list(values)
    return F.expr(
        f"{column} IS NOT NULL AND {column} IN ({literals})" if literals else "false"
    )


def index_in(name: str, values: Iterable[str]) -> Column:
    """Return the zero-based index of a column's value in ``values``, or null if not found."""
    branches = " ".join(
        f"WHEN {sql_text(value)} THEN {i}" for i, value in enumerate(values)
    )
    return F.expr(f"CASE {quote_identifier(name)} {branches} END")


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")


def text_or_null_sql(name: str) -> str:
    """Return :func:`text_or_null` as SQL, which is much faster for building wide projections."""
    return f"CASE WHEN {quote_identifier(name)} NOT IN ({sql_list(MISSING_MARKERS)}) THEN {quote_identifier(name)} END"


def text_or_null(name: str) -> Column:
    """Replace missing-value markers in a string column with null."""
    return F.expr(text_or_null_sql(name))


def finite_or_null_sql(name: str) -> str:
    """Return SQL that replaces NaN and infinite values in a double column with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return f"CASE WHEN abs({quote_identifier(name)}) < double('inf') THEN {quote_identifier(name)} END"


def parse_number(name: str) -> Column:
    """Parse a string as a finite decimal number; anything else, such as ``1,200``, yields null.

    A plain cast is too lenient: it accepts ``12d``, ``0x1p3`` and ``NaN``.
    """
    cast_sql = f"try_cast({quote_identifier(name)} AS DOUBLE)"
    is_valid_sql = f"{quote_identifier(name)} RLIKE {sql_text(_NUMBER_PATTERN)} AND abs({cast_sql}) < double('inf')"
    return F.expr(f"CASE WHEN {is_valid_sql} THEN {cast_sql} END")


def parse_date(name: str) -> Column:
    """Parse a ``YYYY-MM-DD`` or ``M/D/YYYY`` date; return null if invalid or outside 1900-2099."""
    text = F.col(name)
    reordered = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    iso = F.when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_US_DATE_PATTERN), reordered
    )
    return iso.try_cast("date")


def quarter_number(name: str) -> Column:
    """Convert a date to a calendar quarter index in which consecutive quarters differ by one."""
    return F.year(name) * 4 + F.quarter(name)
