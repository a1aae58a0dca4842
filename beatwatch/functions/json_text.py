"""Strict JSON parsing, and JSON serialisation for published records."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'fault')"""
_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_TIME_FORMAT}
# Generated randomly per process so that producers cannot predict it.
_SENTINEL = f"s{secrets.token_hex(8)}"


def parse_json_object(text: str, fields: Iterable[str]) -> Column:
    """Parse top-level `fields` into a struct of strings, or null unless `text` is one JSON object.

    By default, `from_json` ignores trailing content and returns partial results for malformed
    input. To prevent this, the text is wrapped as the first element of a two-element array, where
    trailing content makes the record corrupt, and all corrupt records are rejected. The array's key
    and second element use a secret sentinel to detect input that closes it early or opens another.
    """
    field_names = list(fields)
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    schema = f"{_SENTINEL} array<struct<{fields_ddl}>>, fault string"
    wrapped = f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{field_names[0]}":"{_SENTINEL}"}}]}}')"""
    pair = f"parsed.{_SENTINEL}"
    is_single_object = (
        f"size({pair}) = 2 AND get({pair}, 1).`{field_names[0]}` = '{_SENTINEL}'"
    )
    # Bind the result to a lambda variable so that it can be reused without parsing the JSON again.
    validator = (
        f"parsed -> if(parsed.fault IS NULL AND {is_single_object}, {pair}[0], NULL)"
    )
    return F.expr(
        f"transform(array(from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})), {validator})[0]"
    )


def to_json_document(*columns: Column | str) -> Column:
    """Serialise columns as a JSON object with explicit nulls and ISO 8601 timestamps."""
    return F.to_json(F.struct(*columns), _JSON_WRITE_OPTIONS)
