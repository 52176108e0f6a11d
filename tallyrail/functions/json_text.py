"""Column expressions for JSON type and precision information that ``from_json`` discards.

With string fields, ``from_json`` returns the same value for the object ``{}`` and the string
``"{}"``, and it parses fractional numbers as doubles, which loses precision. ``expose_tokens``
rewrites the JSON so that the same parser returns each value's raw token.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    when,
)

# Standard JSON only. By default Spark accepts single quotes and NaN, and limits depth and digits.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

TOKEN_PREFIX = "="

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UP_TO_NAME = rf'(?:[^"]++|"{_STRING_BODY}"(?!{_WHITESPACE}:))*+'
_TOKEN = r"[\[{]|[-+.\w]*+"
_MEMBER = (
    rf'\G({_UP_TO_NAME})"({_STRING_BODY})"{_WHITESPACE}:{_WHITESPACE}(?=({_TOKEN}))'
)

_NUMBER = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?$"
_LONG_DIGITS = 19


def expose_tokens(text: Column) -> Column:
    """Rewrite every member ``"name": value`` as ``"=name": "token", "": value``.

    The token is the raw literal for numbers, booleans and null, the opening bracket for objects
    and arrays, and empty for strings. The result is well-formed if and only if the input is.
    """
    return regexp_replace(text, _MEMBER, f'$1"{TOKEN_PREFIX}$2":"$3","":')


def token_type(token: Column) -> Column:
    """Return the JSON type for a token from ``expose_tokens``."""
    return (
        when(token == "", "string")
        .when(token == "{", "object")
        .when(token == "[", "array")
        .when(token == "null", "null")
        .when(token.isin("true", "false"), "boolean")
        .when(token.isNotNull(), "number")
    )


def is_number(token: Column) -> Column:
    """Check whether a token from ``expose_tokens`` is a number."""
    return token.rlike("^[-0-9]")


def starts_with_null(text: Column) -> Column:
    """Check whether the first JSON value in a string is ``null``."""
    return text.rlike(rf"^{_WHITESPACE}null\b")


def parse_integer(text: Column) -> Column:
    """Parse a string as a long, returning null for non-integer input or 64-bit overflow."""
    return when(text.rlike(r"^[-+]?[0-9]+\z"), text.try_cast("long"))


def truncate_number(token: Column) -> Column:
    """Truncate a JSON number toward zero, returning null on 64-bit overflow.

    The decimal point is shifted with string operations, because a cast would first round to the
    nearest double or decimal, which could change the integer part.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(token, _NUMBER, n) for n in range(1, 5)
    )
    digits = regexp_replace(concat(integer_part, fraction), "^0+", "")
    shift = coalesce(exponent.try_cast("double"), lit(0.0)) - length(fraction)
    width = least(greatest(length(digits) + shift, lit(0)), lit(_LONG_DIGITS + 1))
    return concat(sign, lit("0"), rpad(digits, width.cast("int"), "0")).try_cast("long")
