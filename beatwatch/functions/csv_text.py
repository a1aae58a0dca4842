"""Field splitting for CSV lines whose column count and order vary between files.

Spark's CSV reader applies one schema to all files by position, so it cannot read these exports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatwatch.functions.fields import as_column, null_if_empty

# Matches a comma and the next field. Possessive quantifiers avoid a stack overflow on long fields.
_COMMA_AND_FIELD = r',((?:"[^"]*+"?+)*+[^,]*+)'


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving quotes and any commas inside double quotes."""
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def field_text(field: Column | str) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    field = as_column(field)
    unquoted = F.regexp_replace(field, '^"|"("?)', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_field(field: Column | str) -> Column:
    """Unquote a field, returning null if the result is empty."""
    return null_if_empty(field_text(field))
