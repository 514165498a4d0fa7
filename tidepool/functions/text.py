"""Text column expressions: word tokens, CSV fields, numbers in text, formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words: maximal runs of Unicode letters, Unicode digits, underscore and apostrophe.
WORD_PATTERN = r"[\p{L}\p{N}_']+"

# One CSV field with the separator before it: a double-quoted field (a doubled
# quote inside stands for one quote) or an unquoted run up to the next comma.
# Spaces at the start of the line or right after a comma are skipped.  Possessive runs keep long quoted
# fields off the matcher's stack.
CSV_FIELD_PATTERN = r'(?:^|(?<=,)) *+("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

# The same with spaces allowed on both sides of a quoted field.
CSV_VALUE_PATTERN = r'(?:^|(?<=,)) *+("[^"]*+(?:""[^"]*+)*+"(?= *+(?:,|\z))|[^,]*+)'

# A finite decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Array of the words of ``text`` in order; NULL text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def _unquoted(field: Column) -> Column:
    return F.when(
        field.startswith('"') & (F.length(field) >= 2) & field.endswith('"'),
        F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def csv_fields(line) -> Column:
    """Fields of one CSV line: quotes honoured and removed, spaces before a field skipped; an empty line has none."""
    fields = F.transform(F.regexp_extract_all(_col(line), F.lit(CSV_FIELD_PATTERN), 1), _unquoted)
    return F.when(_col(line) == "", F.array().cast("array<string>")).otherwise(fields)


def csv_values(line) -> Column:
    """Fields of one CSV line: quotes honoured and removed, no spaces around any field."""
    raw = F.regexp_extract_all(_col(line), F.lit(CSV_VALUE_PATTERN), 1)
    return F.transform(raw, lambda f: F.trim(_unquoted(F.trim(f))))


def decimal_or_null(text) -> Column:
    """Trimmed text as DOUBLE when it is a finite decimal number, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def count_line(word, count) -> Column:
    """``word: count`` text."""
    return F.format_string("%s: %d", _col(word), _col(count))
