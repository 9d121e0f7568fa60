"""Encode and parse the wire format: UTF-8 ``<user>,<ad>``, without quoting or trimming.

Trailing empty fields are ignored, so ``u,`` has one field and ``u,,x`` has three.
A comma is never part of a multi-byte UTF-8 sequence. Payloads are therefore split as bytes, and
only the fields that a query reads are decoded, with invalid bytes replaced by U+FFFD.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","


def has_more_fields(payload: Column, than: int) -> Column:
    """Check for a non-empty field after the first ``than`` fields; null if the payload is null."""
    text = payload.cast("string")
    separator = F.lit(SEPARATOR)
    leading_fields = F.substring_index(text, SEPARATOR, than)
    return F.replace(text, separator) != F.replace(leading_fields, separator)


def is_malformed(payload: Column) -> Column:
    """Check whether the payload is null or has no ad ID field, and so can't be counted."""
    return payload.isNull() | ~has_more_fields(payload, than=1)


def extract_user_id(payload: Column) -> Column:
    """Extract the user ID: the first field, or the whole payload if it has no separator."""
    return F.make_valid_utf8(F.substring_index(payload.cast("string"), SEPARATOR, 1))


def extract_ad_id(payload: Column) -> Column:
    """Extract the ad ID: the second field, or null if it is missing."""
    first_two_fields = F.substring_index(payload.cast("string"), SEPARATOR, 2)
    ad_id = F.substring_index(first_two_fields, SEPARATOR, -1)
    return F.when(has_more_fields(payload, than=1), F.make_valid_utf8(ad_id))


def encode_payload(user_id: Column | str, ad_id: Column | str) -> Column:
    """Encode a user ID and an ad ID as a binary payload; null if either is null."""
    return F.concat(user_id, F.lit(SEPARATOR), ad_id).cast("binary")
