"""Broker payload expressions: UTF-8 text, validity and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col


def utf8_text(value: Column | str) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_col(value).cast("string"))


def raw_text(value: Column | str) -> Column:
    """Bytes viewed as a string without validation.

    Substring tests of ASCII keywords give the same answer as on the repaired
    text and skip the validation pass, so filters use this form.
    """
    return _col(value).cast("string")


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are valid UTF-8; NULL for a NULL value."""
    return F.is_valid_utf8(_col(value).cast("string"))


def bad_record_reason(value: Column | str) -> Column:
    """'null_value', 'bad_utf8' or NULL for a usable payload."""
    value = _col(value)
    return F.when(value.isNull(), F.lit("null_value")).when(~is_valid_utf8(value), F.lit("bad_utf8"))


def json_payload(fields: dict[str, Column]) -> Column:
    """Compact JSON object of ``fields`` with keys in sorted order and nulls kept."""
    struct = F.struct(*[fields[k].alias(k) for k in sorted(fields)])
    return F.to_json(struct, {"ignoreNullFields": "false"})
