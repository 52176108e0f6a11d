"""Column expressions for decoding text from message bytes and headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, try_element_at


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def last_header(headers: Column, key: str) -> Column:
    """Return the decoded value of the last header matching ``key`` exactly, or null if absent."""
    matching = F.filter(headers, lambda header: header["header_key"] == key)
    return decode_utf8(try_element_at(matching, lit(-1))["header_value"])


def has_text(column: str) -> Column:
    """Check whether a column is neither null nor empty. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")
