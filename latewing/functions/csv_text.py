"""Column expressions for CSV field parsing, header normalization and type inference."""

import math
import string
from collections.abc import Mapping, Sequence
from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

from latewing.functions.basics import first_matching_rule

# Matches a field and its leading comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?[0-9]++(\.[0-9]++)?\z"
_BOOLEAN = r"(?i)\A(true|false)\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class TypeFlags(IntFlag):
    """Types a value can be parsed as. A column's flags are the bitwise AND of its values' flags."""

    BIGINT = 1
    INTEGER = 2
    DOUBLE = 4
    BOOLEAN = 8
    DATE = 16


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def raw_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote consumes the rest of the line."""
    regex_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    unescaped = regexp_replace(substr(field, lit(2)), '"("?)', "$1")
    return when(field.startswith('"'), unescaped).otherwise(field)


def field_text(field: Column) -> Column:
    """Return the unquoted value of a raw field, or null if it is empty."""
    return when(~field.isin("", '"', '""'), unquote(field))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line has unbalanced quotes, e.g. because it was truncated mid-field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def normal_name(name: Column) -> Column:
    """Normalize a header name: trim whitespace, lowercase, and replace spaces with underscores."""
    trimmed = regexp_replace(name, r"(?U)\A\s+|\s+\z", "")
    # Skip ``lower`` for ASCII names: its Unicode case tables take seconds to load in each JVM.
    lowered = when(name.rlike(r"\P{ASCII}"), lower(trimmed)).otherwise(trimmed)
    return translate(
        lowered, f"{string.ascii_uppercase} ", f"{string.ascii_lowercase}_"
    )


def parse_header(header: Column) -> Column:
    """Parse a header line into normalized column names, preserving order."""
    return transform(raw_fields(header), lambda field: normal_name(unquote(field)))


def missing_column_names(expected: Sequence[str], actual: Column) -> Column:
    """Return the names in ``expected`` missing from the ``actual`` array, preserving order."""
    return array_except(lit(list(expected)), actual)


def is_number(text: Column) -> Column:
    """Check for a plain decimal number (not ``NA`` or ``1e3``), ignoring surrounding spaces."""
    return trim(text).rlike(_NUMBER)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double, returning null on invalid input or overflow."""
    number = text.try_cast("double")
    return when(is_number(text) & (F.abs(number) < math.inf), number)


def parse_flag(text: Column) -> Column:
    """Parse like ``parse_number``, also mapping case-insensitive ``true``/``false`` to 1/0."""
    flag_value = text.try_cast("boolean").cast("double")
    return when(trim(text).rlike(_BOOLEAN), flag_value).otherwise(parse_number(text))


def infer_type_flags(text: Column) -> Column:
    """Infer a field's ``TypeFlags``. Empty fields return null and don't affect the column type."""
    base_flags = TypeFlags.INTEGER | TypeFlags.DOUBLE
    fits_bigint = text.try_cast("bigint").isNotNull()
    integer_flags = when(fits_bigint, int(base_flags | TypeFlags.BIGINT)).otherwise(
        int(base_flags)
    )
    return (
        when(text.rlike(_INTEGER), integer_flags)
        .when(text.rlike(_NUMBER), int(TypeFlags.DOUBLE))
        .when(text.rlike(_BOOLEAN), int(TypeFlags.BOOLEAN))
        .when(
            text.rlike(_ISO_DATE) & text.try_cast("date").isNotNull(),
            int(TypeFlags.DATE),
        )
        .when(text != "", 0)
    )


def narrowest_type(flags: Column, candidates: Mapping[str, TypeFlags]) -> Column:
    """Return the first candidate type name compatible with ``flags``, defaulting to ``string``."""
    type_rules = {
        name: flags.bitwiseAND(int(flag)) != 0 for name, flag in candidates.items()
    }
    return first_matching_rule(type_rules, "string")
