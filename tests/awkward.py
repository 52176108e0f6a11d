"""Synthetic tables dense in edge cases: skewed keys, ties, nulls, duplicates, invalid payloads."""

from random import Random

from tests.support import BAR, FOO, XXX, at, make_messages, payment, sale, to_json

ACCOUNTS = ["hot"] * 8 + ["A", "a", "A ", "", None, "é", "é", "￮", "🌿", 'q"\\\t']
SALES_TYPES = (
    ["CARD"] * 6 + ["CASH"] * 4 + ["card", "Cash", "caſh", " CARD", "GIFT", "", None]
)
AMOUNTS = [200, -200, 1000, -1000, 250, 600, -600, 2, 0, None, 90_000, 700_000]

# Deliberately corrupted payloads.
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "{",
    "[]",
    "{'a':1}",
    '{"a":1,}',
    '{"a":NaN}',
    b"\xff\x00",
    "7",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def make_timestamp():
        """Return a timestamp on or next to a quarter hour, to produce ties and boundary cases."""
        hours = rng.choice([0, 0, 0, 24, 48, 58, 24 * 9])
        quarters = rng.randrange(16)
        offset = rng.choice([0, 0, 0, 1, -1])
        return at(hours=hours, minutes=15 * quarters, microseconds=offset)

    def make_event_id():
        return rng.choice(
            [None, "", "again", *(f"id{rng.randrange(300)}" for _ in range(9))]
        )

    def make_payment():
        return payment(
            rng.choice(AMOUNTS),
            rng.choice([*ACCOUNTS, f"rare{rng.randrange(30)}"]),
            rng.choice([*ACCOUNTS, f"rare{rng.randrange(30)}"]),
            rng.choice(["GBP"] * 8 + ["USD"] * 4 + ["usd", " GBP ", "EUR", "", None]),
            rng.choice(
                [FOO] * 8 + [BAR] * 6 + [XXX, XXX, FOO.lower(), f"{BAR} ", "", None]
            ),
            payment_id=make_event_id(),
            event_time=make_timestamp(),
        )

    def make_sale():
        return sale(
            rng.choice(AMOUNTS),
            rng.choice(SALES_TYPES),
            rng.choice(["DB"] * 5 + ["ES"] * 4 + ["db", "", None]),
            event_id=make_event_id(),
            event_time=make_timestamp(),
        )

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def build_events(rows):
        rows = add_duplicates(rows)
        seq_numbers = [2**62, *rng.sample(range(-1000, 100_000), len(rows) - 1)]
        return [{**row, "seq": seq} for row, seq in zip(rows, seq_numbers)]

    def build_messages(make_event, valid_event):
        rows = make_messages([valid_event] * 3, partition=9) + make_messages(
            [INVALID_PAYLOADS[3], valid_event], partition=7
        )
        for partition, start_offset in [(0, 0), (0, 400), (1, 2**31 - 50), (2**40, 5)]:
            payloads = add_duplicates(
                [make_event() for _ in range(120)]
                + INVALID_PAYLOADS
                + [to_json(make_event()) + " x"]
            )
            rows += make_messages([valid_event] * 4 + payloads, partition, start_offset)
        for row in rng.sample(rows, 40):
            row["msg_key"] = rng.choice([None, "", "other"])
            null_producer_headers = [*row["headers"], {"header_key": "producer"}]
            row["headers"] = rng.choice([None, [], null_producer_headers])
        return rng.sample(rows, len(rows) - 20)

    def build_requests(column, keys):
        return add_duplicates(
            [
                {
                    "request_id": n,
                    "requested_at": make_timestamp(),
                    column: rng.choice([*keys, "nobody"]),
                }
                for n in range(150)
            ]
        )

    changes = [
        {
            "change_id": n,
            "saved_at": make_timestamp(),
            "account_id": rng.choice(ACCOUNTS) or f"old{n // 20}",
            "carried_amount": rng.choice([*AMOUNTS, None, None]),
        }
        for n in range(80)
    ]
    large_amount = 2**53 + 1
    tables = {
        "payment_events": build_events(
            [make_payment() for _ in range(1200)]
            + [
                payment(large_amount, "big"),
                payment(large_amount, "big", currency="USD"),
            ]
            + [payment(5, "r1", "r2"), payment(5, "r2", "r1"), payment(5, "r2", "r3")]
        ),
        "sale_events": build_events(
            [make_sale() for _ in range(600)]
            + [sale(large_amount), sale(large_amount, "CARD")]
        ),
        "payment_messages": build_messages(make_payment, payment(large_amount)),
        "sale_messages": build_messages(make_sale, sale(large_amount, store="ES")),
        "balance_requests": build_requests("account_id", ACCOUNTS),
        "total_requests": build_requests("sales_type", SALES_TYPES),
        "opening_balances": add_duplicates(changes),
        "opening_totals": [
            {"sales_type": "CARD", "carried_amount": 500},
            {"sales_type": "carD", "carried_amount": 0},
        ],
    }
    targets = [
        *tables["payment_messages"],
        *make_messages([None], partition=5),
        *make_messages([None], 7) * 60,
    ]
    corrections = [
        {
            **make_messages([rng.choice([make_payment(), *INVALID_PAYLOADS[:2]])])[0],
            "correction_id": n,
        }
        | {name: target[name] for name in ("partition_id", "msg_offset")}
        | {"corrected_at": make_timestamp()}
        for n, target in enumerate(rng.choices(targets, k=900))
    ]
    return {**tables, "payment_corrections": add_duplicates(corrections)}
