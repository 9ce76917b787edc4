"""Shared grammar for parsing delimited records with built-in string expressions.

A field that starts with a quote extends to the next quote that is not doubled, and may contain
separators and line breaks. Any other quote is literal. Outside quotes, LF or CRLF ends a record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def record_pattern(separator: str = ",") -> str:
    """Build a regex that matches one record, excluding its line terminator."""
    return f"{_field_pattern(separator)}(?:{_escape_separator(separator)}{_field_pattern(separator)})*+"


def split_fields(record: Column, separator: str = ",") -> Column:
    """Split a record into unquoted fields. The record must not include its line terminator."""

    def unquote(field: Column) -> Column:
        content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1)
        suffix = F.substr(field, F.length(content) + 3)
        unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    field_regex = F.lit(f"({_field_pattern(separator)}){_escape_separator(separator)}")
    fields = F.regexp_extract_all(F.concat(record, F.lit(separator)), field_regex)
    plain_fields = F.split(record, _escape_separator(separator))
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        plain_fields
    )


def ends_inside_quotes(line: Column, separator: str, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    closed_field_pattern = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{_escape_separator(separator)}]*+{_escape_separator(separator)}'
    text = F.concat(F.lit('"'), line) if starts_inside else line
    has_unclosed_quote = text.rlike(
        rf'\A(?:{closed_field_pattern})*+"{_QUOTED_CONTENT_PATTERN}\z'
    )
    return F.when(line.contains('"'), has_unclosed_quote).otherwise(starts_inside)


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^{_escape_separator(separator)}\r\n]++|\r(?!\n))*+'


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum() or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate fields.")
    return "\\" + separator
