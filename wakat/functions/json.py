"""Column expressions over semi-structured JSON documents (Spark VARIANT).

Documents are parsed once with ``parse_json`` and read with ``variant_get``,
which returns NULL for a missing path or an index past the end of an array,
converts quoted numbers, and writes a JSON number as its digits when read as
text.  Field names are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(c) -> Column:
    """Parse a JSON text into a VARIANT; malformed text is an error."""
    return F.parse_json(_col(c))


def try_parse_object(c) -> Column:
    """Parse a JSON text that must be an object; NULL when it does not parse or
    is another kind of JSON value (an array, a number, an HTML error page)."""
    text = _col(c)
    is_object = text.rlike(r"^\s*\{")
    return F.when(is_object, F.try_parse_json(text))


def results_array(doc) -> Column:
    """The top-level ``results`` array as ARRAY<VARIANT>; NULL when missing,
    JSON null, or not an array."""
    return F.try_variant_get(_col(doc), "$.results", "array<variant>")


def results_length(doc) -> Column:
    """Number of elements of ``results``; 0 when missing, null or empty."""
    return F.coalesce(F.size(results_array(doc)), F.lit(0)).cast("int")


def doc_count(doc) -> Column:
    """The top-level ``count`` as a number, NULL when absent."""
    return F.try_variant_get(_col(doc), "$.count", "bigint")


def field(v, path: str, type_: str = "string") -> Column:
    """Typed value at ``path``; NULL when missing, error when uncastable."""
    return F.variant_get(_col(v), path, type_)


def try_field(v, path: str, type_: str = "string") -> Column:
    """Typed value at ``path``; NULL when missing or uncastable."""
    return F.try_variant_get(_col(v), path, type_)


def to_timestamp_ntz(text) -> Column:
    """ISO text to a timestamp without time zone: a zone suffix ('Z', '+01:00')
    is dropped and the wall-clock time kept."""
    return _col(text).cast("timestamp_ntz")
