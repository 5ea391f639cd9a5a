"""Splitting one CSV record held in a string column, with built-in expressions.

A field is either a quoted field (double quotes, a doubled quote standing for
one quote, optionally padded by spaces) or unquoted text up to the next comma.
Prefixing the record with a comma makes every field start with a comma, so
``regexp_extract_all`` returns the fields in order, empty ones included.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a complete quoted field that ends the
# field, or else any text without a comma.  The quoted part never gives back what it
# took, so a field of any length needs no deep stack.
_FIELD_PATTERN = r',( *"(?:[^"]|"")*+" *(?=,|\z)|[^,]*)'
_QUOTED = r'^"(?:[^"]|"")*+"\z'
_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def csv_fields(record: Column) -> Column:
    """The raw fields of one CSV record, quotes and spaces untouched; null for a
    null record."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a fully quoted field and undouble inner
    quotes; any other text is returned as it is."""
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def trim_spaces(field: Column) -> Column:
    """Remove surrounding space characters (not tabs)."""
    return F.btrim(field, F.lit(" "))


def null_if_missing(field: Column) -> Column:
    """Empty text or the text NA stand for a missing value."""
    return F.when((field == F.lit("")) | (field == F.lit("NA")), F.lit(None).cast("string")).otherwise(field)


def strict_long(text: Column) -> Column:
    """A decimal integer within signed 64 bits, else null (no spaces, no
    fractions, no exponent)."""
    return F.when(text.rlike(_DECIMAL_INTEGER), text.try_cast("bigint"))
