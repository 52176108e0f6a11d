"""Tests for payload decoding and encoding. Malformed payloads are deliberately corrupted."""

import json
import re
from collections import Counter
from decimal import Decimal
from random import Random

from tallyrail import PAYMENTS, SALES
from tallyrail.operators.codec import decode
from tallyrail.operators.journal import as_messages
from tallyrail.plans.topic_health import field_usage
from tests.support import (
    BAR,
    LONG_MAX,
    as_dict,
    as_multiset,
    make_messages,
    make_messages_df,
    payment,
    make_payments_df,
)

MALFORMED = ("malformed", None, None)
NO_EVENT = ("no_event", None, None)

CASES = {
    None: NO_EVENT,
    "null": NO_EVENT,
    " \n null and more": NO_EVENT,
    "nullify": MALFORMED,
    "": MALFORMED,
    " \n": MALFORMED,
    "204": MALFORMED,
    '"text"': MALFORMED,
    '[{"eventId":"a"}]': MALFORMED,
    '{"eventId":"a"': MALFORMED,
    '{"eventId":"a",}': MALFORMED,
    "{'eventId':'a'}": MALFORMED,
    '{"eventId":"a","other":NaN}': MALFORMED,
    '{"eventId":"a\tb"}': MALFORMED,
    "{}": ("ok", None, None),
    '{"eventId":"a"} {"eventId":"b"': ("ok", "a", None),
    '{"EventId":"a","nested":{"eventId":"b","k":1,"k":2}}': ("ok", None, None),
    '{"\\u0065ventId":" a\\n"}': ("ok", " a\n", None),
    '{"_corrupt":"x","=eventId":"y","":"z","eventId":1.0}': ("ok", "1.0", None),
    '{"eventId":{},"eventId":"last"}': ("ok", "last", None),
    '{"eventId":"first","eventId":null}': ("ok", None, None),
    b'{"eventId":"a\xe9-\xf0\x9f"}': ("ok", "a�-�", None),
    '{"eventId":7}': ("ok", "7", None),
    '{"eventId":1.50}': ("ok", "1.50", None),
    '{"eventId":-0}': ("ok", "-0", None),
    '{"eventId":1e999}': ("ok", "1e999", None),
    '{"eventId":true}': ("ok", "true", None),
    '{"eventId":"{\\"a\\":1}"}': ("ok", '{"a":1}', None),
    '{"eventId":{"a":1}}': MALFORMED,
    '{"eventId":[]}': MALFORMED,
}
AMOUNTS = {
    "null": None,
    '""': None,
    '"-12"': -12,
    '"+007"': 7,
    "10.9": 10,
    "-10.9": -10,
    "-0.5": 0,
    "7.5e3": 7500,
    "1234E-2": 12,
    "0e999999999999": 0,
    "5e-999999999999": 0,
    "0.99999999999999999999999999999999999999999": 0,
    "9007199254740993.7": 9007199254740993,
    f"{LONG_MAX}.9": LONG_MAX,
    f"{-LONG_MAX - 1}": -LONG_MAX - 1,
}
BAD_AMOUNTS = [
    *(f"{LONG_MAX + 1}", f'"{LONG_MAX + 1}"', "1e19", "1e999", "01"),
    *('"1.5"', '"1e3"', '"3,50"', '"n/a"', '" "', "true", "[1]", "{}", "NaN"),
]


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def parse_first_json_value(payload: bytes):
    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=reject_constant,
    )
    return decoder.raw_decode(payload.decode(errors="replace").lstrip(" \t\r\n"))[0]


def reference_decode(payload: bytes) -> tuple:
    try:
        value = parse_first_json_value(payload)
    except ValueError:
        return MALFORMED
    if not isinstance(value, dict):
        return NO_EVENT if value is None else MALFORMED
    if any(isinstance(value.get(name), (dict, list)) for name in SALES.fields.values()):
        return MALFORMED
    event_id = value.get("eventId")
    amount = value.get("salesAmount")
    if amount in (None, ""):
        amount = None
    elif isinstance(amount, RawJsonNumber) or re.fullmatch(r"[-+]?[0-9]+", str(amount)):
        if not -LONG_MAX - 2 < Decimal(amount) < LONG_MAX + 1:
            return MALFORMED
        amount = int(Decimal(amount))
    else:
        return MALFORMED
    return (
        "ok",
        json.dumps(event_id) if isinstance(event_id, bool) else event_id,
        amount,
    )


def generate_fuzzed_payloads(count: int) -> list[bytes]:
    """Generate JSON objects with edge-case keys and values.

    About half are selected for mutation, which may insert, delete or replace one byte.
    """
    rng = Random(0)
    names = [
        "eventId",
        "salesAmount",
        "salesType",
        "eventId",
        "salesAmount",
        "",
        "=",
        'a\\":',
        "é",
    ]
    values = [
        *(amount for amount in AMOUNTS if "999999999999" not in amount),
        *BAD_AMOUNTS,
        *(
            '"a"',
            '"\\\\"',
            '"\\":1"',
            '"[x"',
            "false",
            '["a",{"eventId":2}]',
            '{"k":1,"k":[]}',
        ),
    ]
    payloads = []
    for _ in range(count):
        colon = rng.choice([":", " :\n"])
        members = (
            f'"{rng.choice(names)}"{colon}{rng.choice(values)}'
            for _ in range(rng.randrange(4))
        )
        payload = bytearray(("{" + ",".join(members) + "}").encode())
        if rng.random() < 0.5:
            index = rng.randrange(len(payload) + 1)
            replacement = bytes(rng.choices(b'"\\{}[],: .e-1\xc3', k=rng.randrange(2)))
            payload[index : index + rng.randrange(2)] = replacement
        payloads.append(bytes(payload))
    return payloads


def decoded(spark, payloads) -> dict:
    payloads = list(payloads)
    decoded_df = decode(
        make_messages_df(spark, make_messages(payloads)).repartition(2), SALES
    )
    by_offset = as_dict(decoded_df, "msg_offset", "status", "event_id", "sales_amount")
    return {payload: by_offset[offset] for offset, payload in enumerate(payloads)}


def test_decode_validates_syntax_and_parses_string_fields(spark):
    assert decoded(spark, CASES) == CASES


def test_decode_coerces_valid_amounts_and_rejects_invalid_ones(spark):
    expected = {
        f'{{"salesAmount":{text}}}': ("ok", None, amount)
        for text, amount in AMOUNTS.items()
    }
    expected |= {
        f'{{"eventId":"a","salesAmount":{text}}}': MALFORMED for text in BAD_AMOUNTS
    }
    assert decoded(spark, expected) == expected


def test_decode_handles_large_and_deeply_nested_payloads(spark):
    memo = '\\"x' * 100_000
    nested_array = "[" * 2000 + "]" * 2000
    payload = (
        f'{{"memo":"{memo}","nest":{nested_array},"eventId":"end","salesAmount":1.5}}'
    )
    assert list(decoded(spark, [payload]).values()) == [("ok", "end", 1)]


def test_decode_matches_python_json_parser(spark):
    expected = {
        payload: reference_decode(payload) for payload in generate_fuzzed_payloads(6000)
    }
    assert decoded(spark, expected) == expected
    assert sum(status == "ok" for status, *_ in expected.values()) > 500


def test_field_usage_matches_python_json_parser(spark):
    json_types = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    payloads = generate_fuzzed_payloads(3000)
    expected = Counter()
    for payload in payloads:
        try:
            members = parse_first_json_value(payload).items()
        except (ValueError, AttributeError):
            continue
        expected.update(
            (name, json_types.get(type(value), "null")) for name, value in members
        )
    usage = field_usage(
        make_messages_df(spark, make_messages(payloads)), SALES
    ).collect()
    assert {(row.field_name, row.json_kind): row.messages for row in usage} == expected


def test_encoded_payloads_are_compact_and_preserve_nulls(spark):
    events = [
        payment(800, "XYZ", "DEF", rails=BAR, payment_id="payment5"),
        payment(None, '"\\/\b\t\n\f\r\x1f\x7fé🌿', None, None, None, payment_id=None),
    ]
    messages_df = as_messages(make_payments_df(spark, events), PAYMENTS)
    assert as_dict(messages_df, "msg_key", "string(payload)") == {
        "payment5": '{"paymentId":"payment5","amount":800,"currency":"GBP","toAccount":"DEF",'
        '"fromAccount":"XYZ","rails":"BANK_RAILS_BAR"}',
        None: '{"paymentId":null,"amount":null,"currency":null,"toAccount":null,'
        '"fromAccount":"\\"\\\\/\\b\\t\\n\\f\\r\\u001F\x7fé🌿","rails":null}',
    }


def test_encode_decode_round_trip(spark):
    rng = Random(0)
    code_points = [
        *range(0x100),
        *range(0x100, 0xD800, 300),
        *range(0xE000, 0x110000, 8000),
        0xFFFF,
    ]

    def random_text():
        text = "".join(map(chr, rng.choices(code_points, k=rng.randrange(12))))
        return rng.choice(
            [text] * 8 + [None, "{}", "[1]", "1.50", "0", "null", '"Infinity"']
        )

    def random_amount():
        return rng.choice(
            [None, LONG_MAX, -LONG_MAX - 1, rng.randint(-LONG_MAX, LONG_MAX)]
        )

    events = [
        payment(
            random_amount(),
            random_text(),
            random_text(),
            random_text(),
            payment_id=random_text(),
        )
        for _ in range(3000)
    ]
    payments_df = make_payments_df(spark, events)
    decoded_df = decode(as_messages(payments_df.repartition(2), PAYMENTS), PAYMENTS)
    assert as_multiset(decoded_df, "msg_offset", *PAYMENTS.fields) == as_multiset(
        payments_df, "seq", *PAYMENTS.fields
    )
