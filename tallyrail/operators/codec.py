"""Deserialize messages to typed events and serialize them back, using only built-in expressions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline_outer,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from tallyrail.flows import Flow
from tallyrail.functions import json_text

OK = "ok"
NO_EVENT = "no_event"
MALFORMED = "malformed"

_VALUES = "_values"
_CORRUPT = "_corrupt"
_PARSER_OPTIONS = {**json_text.STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT}

# Matches the numbers that from_json reformats: decimals, -0 and very large values.
_REFORMATTED_NUMBER = r'^(?:-?[0-9]+\.|0$|"-?Infinity)'


def decode(messages: DataFrame, flow: Flow) -> DataFrame:
    """Parse each message's ``payload`` and add ``status`` and the flow's event columns.

    The status is ``no_event`` for a null payload or JSON null, ``ok`` for an object whose known
    fields are all valid, and ``malformed`` otherwise; the event columns are null unless it is
    ``ok``. Unknown fields and trailing text are ignored, and a duplicate key takes its last value.
    Text fields accept any scalar. The amount accepts a number (truncated toward zero), an integer
    string or an empty string.

    Most payloads are parsed once. A second parse, to inspect the raw tokens, is needed only when a
    known field may have been an object, an array or a decimal.
    """
    values, event = _build_decoder(flow)
    parsed = messages.withColumn(_VALUES, values).withColumn("_event", event)
    # The generator blocks predicate pushdown. With a projection, filters would be pushed down and
    # would re-parse the payload for each reference to an event column.
    return parsed.select(*messages.columns, inline_outer("_event"))


@cache
def encoded_event(flow: Flow) -> Column:
    """Serialize the event columns to a compact JSON payload, in field order and including nulls."""
    event = struct(*(col(column).alias(name) for column, name in flow.fields.items()))
    return to_json(event, {"ignoreNullFields": "false"}).cast("binary")


@cache
def _build_decoder(flow: Flow) -> tuple[Column, Column]:
    """Build expressions for the initial parse and the one-element event array derived from it."""
    # The parser and the regexes replace invalid bytes themselves, so no validation pass is needed.
    text = col("payload").cast("string")
    values = {column: col(_VALUES)[name] for column, name in flow.fields.items()}
    is_object = col(_VALUES).isNotNull() & col(_VALUES)[_CORRUPT].isNull()
    use_fast_path, fast_path_event = _decode_fast_path(values, flow)
    error_status = when(text.isNull() | json_text.starts_with_null(text), NO_EVENT)

    token_names = [json_text.TOKEN_PREFIX + name for name in flow.fields.values()]
    # ``transform`` binds the second parse to a lambda variable, so it is evaluated only once.
    second_parse = array(_parse(json_text.expose_tokens(text), token_names))
    slow_path = transform(
        second_parse, lambda tokens: _decode_with_tokens(values, tokens, flow)
    )
    event = (
        when(is_object & use_fast_path, array(fast_path_event))
        .when(is_object, slow_path)
        .otherwise(array(_empty_event(error_status.otherwise(MALFORMED), flow)))
    )
    return _parse(text, list(flow.fields.values())), event


def _decode_fast_path(values: dict[str, Column], flow: Flow) -> tuple[Column, Column]:
    """Return whether the parsed values can be used as is, and the event built from them."""
    amount = values[flow.amount_column].try_cast("long")
    use_fast_path = amount.cast("string").eqNullSafe(values[flow.amount_column])
    for column, value in values.items():
        if column != flow.amount_column:
            use_fast_path &= _is_unambiguous_string(value)
    return use_fast_path, _event(lit(OK), {**values, flow.amount_column: amount})


def _decode_with_tokens(
    values: dict[str, Column], tokens: Column, flow: Flow
) -> Column:
    """Build and validate the event from the parsed values and their raw JSON tokens."""
    fields, all_valid = {}, lit(True)
    for column, value in values.items():
        parse_field = _amount_field if column == flow.amount_column else _text_field
        token = tokens[json_text.TOKEN_PREFIX + flow.fields[column]]
        fields[column], is_valid = parse_field(value, token)
        all_valid &= is_valid
    return when(all_valid, _event(lit(OK), fields)).otherwise(
        _empty_event(lit(MALFORMED), flow)
    )


def _parse(text: Column, field_names: list[str]) -> Column:
    schema = ", ".join(f"`{name}` string" for name in [*field_names, _CORRUPT])
    return from_json(text, schema, _PARSER_OPTIONS)


def _event(status: Column, fields: dict[str, Column]) -> Column:
    return struct(
        status.alias("status"), *(value.alias(name) for name, value in fields.items())
    )


def _empty_event(status: Column, flow: Flow) -> Column:
    return _event(status, dict.fromkeys(flow.fields, lit(None)))


def _is_unambiguous_string(value: Column) -> Column:
    """Check that a parsed value is unambiguous text. Most start with a letter and skip the regex."""
    maybe_number = (value < "A") & value.rlike(_REFORMATTED_NUMBER)
    return value.isNull() | ~(
        value.startswith("{") | value.startswith("[") | maybe_number
    )


def _text_field(value: Column, token: Column) -> tuple[Column, Column]:
    """Return a text field's value and whether it is valid."""
    text = when(json_text.is_number(token), token).otherwise(value)
    return text, token.isNull() | ~token.isin("{", "[")


def _amount_field(value: Column, token: Column) -> tuple[Column, Column]:
    """Return the amount field's value and whether it is valid."""
    number = json_text.truncate_number(token)
    amount = when(json_text.is_number(token), number).otherwise(
        json_text.parse_integer(value)
    )
    return amount, value.isNull() | (value == "") | amount.isNotNull()
