"""Test graph jobs against brute-force results, covering a hub, long chains and nested cycles."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import create_autospec

import pytest

from tallyrail.operators.graph import earliest_arrivals
from tallyrail.operators.routing import accepted_payments
from tallyrail.plans import networks
from tallyrail.session import conf_defaults
from tallyrail.sources.scratch import IterationState
from tests.support import XXX, as_dict, at, payment, make_payments_df

NON_TRANSFER_PAYMENTS = [
    payment(5, "self", "self"),
    payment(-5, "x", "y"),
    payment(0, "x", "y"),
    payment(5, "x", None),
    payment(5, None, "y"),
    payment(5, "x", "y", rails=XXX),
]


@pytest.fixture(scope="module")
def transfers():
    rng = Random(0)

    def make_shuffled_ids(prefix, count):
        return rng.sample([f"{prefix}{n}" for n in range(count)], count)

    cycle = make_shuffled_ids("cycle", 150)
    two_way_chain = make_shuffled_ids("two-way", 100)
    random_nodes = make_shuffled_ids("crowd", 120)
    edges = [
        *pairwise(make_shuffled_ids("chain", 150)),
        *pairwise([*cycle, cycle[0]]),
        *pairwise(two_way_chain),
        *pairwise(reversed(two_way_chain)),
        *pairwise([cycle[0], *make_shuffled_ids("bridge", 20), two_way_chain[0]]),
        *(("hub", dst) for dst in random_nodes[:40] * 3),
        *(rng.sample(random_nodes, 2) for _ in range(170)),
        *pairwise(["", "🌿", "￮", ""]),
        *pairwise(["🌿🌿", "￮￮", "🌿🌿"]),
    ]
    return [
        payment(rng.randrange(1, 500), src, dst, event_time=at(hours=rng.randrange(6)))
        for src, dst in edges
    ]


@pytest.fixture(scope="module")
def payments(spark, transfers):
    return accepted_payments(make_payments_df(spark, transfers + NON_TRANSFER_PAYMENTS))


def ends(transfer):
    return transfer["from_account"], transfer["to_account"]


def compute_reachability(edges):
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for start in {account for edge in edges for account in edge}:
        reachable[start], frontier = {start}, {start}
        while (
            frontier := {dst for src in frontier for dst in successors[src]}
            - reachable[start]
        ):
            reachable[start] |= frontier
    return reachable


def test_networks_match_weakly_connected_components(payments, transfers):
    edges = [ends(transfer) for transfer in transfers]
    reachable = compute_reachability(edges + [(dst, src) for src, dst in edges])
    expected = {
        account: (min(component), len(component))
        for account, component in reachable.items()
    }
    assert as_dict(networks.networks(payments)) == expected


def test_rings_match_strongly_connected_components(payments, transfers):
    reachable = compute_reachability([ends(transfer) for transfer in transfers])
    expected = {}
    for account, descendants in reachable.items():
        component = {other for other in descendants if account in reachable[other]}
        if len(component) > 1:
            internal_amount = sum(
                t["amount"] for t in transfers if set(ends(t)) <= component
            )
            expected[account] = (min(component), len(component), internal_amount)
    assert as_dict(networks.rings(payments)) == expected


@pytest.mark.parametrize(
    "analyse, expected",
    [
        (networks.rings, dict.fromkeys("abc", ("a", 3, 15))),
        (networks.networks, dict.fromkeys("abcde", ("a", 5))),
    ],
)
def test_iterations_do_not_broadcast_labels(
    spark, monkeypatch, capsys, analyse, expected
):
    """Each label table is small enough to broadcast, but their total across iterations is not."""
    events = [payment(5, src, dst) for src, dst in pairwise("abcade")]
    payments_df = accepted_payments(make_payments_df(spark, events))
    original_save = IterationState.save

    def explain_and_save(state, name, df):
        df.explain()
        return original_save(state, name, df)

    monkeypatch.setattr(IterationState, "save", explain_and_save)
    with conf_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert as_dict(analyse(payments_df)) == expected
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_flow_rank_matches_weighted_pagerank(payments, transfers):
    accounts = {account for transfer in transfers for account in ends(transfer)}
    outflow = Counter()
    for transfer in transfers:
        outflow[transfer["from_account"]] += transfer["amount"]
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_share = sum(
            scores[account] for account in accounts - set(outflow)
        ) / len(accounts)
        contribs = dict.fromkeys(accounts, dangling_share)
        for transfer in transfers:
            src, dst = ends(transfer)
            contribs[dst] += scores[src] * transfer["amount"] / outflow[src]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contribs[account]
            for account in accounts
        }
    assert as_dict(networks.flow_rank(payments)) == pytest.approx(
        scores, rel=1e-11, abs=0
    )


@pytest.mark.parametrize("origin", [None, "", "unknown"])
def test_trace_returns_earliest_arrival_times(payments, transfers, origin):
    start = "hub" if origin is None else origin
    arrivals = {start: at(days=-1)}
    for transfer in sorted(transfers, key=lambda transfer: transfer["event_time"]):
        (src, dst), time = ends(transfer), transfer["event_time"]
        if arrivals.get(src, time) < time:
            arrivals.setdefault(dst, time)
    expected = {
        account: (start, time) for account, time in arrivals.items() if account != start
    }
    assert as_dict(networks.trace(payments, origin)) == expected


@pytest.mark.parametrize("shop", [None, "shop-{}", "one-shop"])
def test_trace_traverses_long_chain_in_few_iterations(spark, monkeypatch, shop):
    """If ``shop`` is set, each sender pays that shop before the next account in the chain."""
    accounts = [f"stop{n}" for n in range(400)]
    edges = list(enumerate(pairwise(accounts)))
    chain_payments = [
        payment(1, src, dst, event_time=at(minutes=n)) for n, (src, dst) in edges
    ]
    simultaneous_payments = [
        payment(1, dst, "never", event_time=at(minutes=n)) for n, (_, dst) in edges
    ]
    late_shortcut = payment(1, accounts[0], accounts[300], event_time=at(days=1))
    purchases = [
        payment(1, src, shop.format(n), event_time=at(minutes=n, seconds=-30))
        for n, (src, _) in (edges if shop else [])
    ]
    back_edge = payment(1, "one-shop", accounts[0], event_time=at(days=2))
    events = [
        *chain_payments,
        *simultaneous_payments,
        late_shortcut,
        *purchases,
        back_edge,
    ]
    payments_df = accepted_payments(make_payments_df(spark, events))

    save_spy = create_autospec(IterationState.save, side_effect=IterationState.save)
    monkeypatch.setattr(IterationState, "save", save_spy)
    arrivals = as_dict(
        networks.trace(payments_df, accounts[0]), "account_id", "reached_at"
    )
    shop_arrivals = {
        purchase["to_account"]: purchase["event_time"]
        for purchase in reversed(purchases)
    }
    assert arrivals == {dst: at(minutes=n) for n, (_, dst) in edges} | shop_arrivals
    assert save_spy.call_count < 40


def test_trace_does_not_rescan_transfers_on_every_hop(spark, no_broadcast):
    accounts = [f"stop{n}" for n in range(16)]
    edges = list(enumerate(pairwise(accounts)))
    chain_payments = [
        payment(1, src, dst, event_time=at(minutes=n)) for n, (src, dst) in edges
    ]
    purchases = [
        payment(1, accounts[1], "shop", event_time=at(days=1, seconds=n))
        for n in range(500)
    ]
    transfers_df = networks.filter_transfers(
        accepted_payments(make_payments_df(spark, chain_payments + purchases))
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    arrivals = as_dict(
        earliest_arrivals(
            transfers_df.mapInArrow(count_rows, transfers_df.schema), accounts[0]
        )
    )
    assert arrivals == {dst: at(minutes=n) for n, (_, dst) in edges} | {
        "shop": at(days=1)
    }
    assert 0 < rows_read.value <= 5 * len(chain_payments + purchases)


@pytest.mark.parametrize(
    "analyse", [networks.networks, networks.rings, networks.flow_rank, networks.trace]
)
def test_input_without_transfers_returns_no_rows(spark, analyse):
    assert analyse(
        accepted_payments(make_payments_df(spark, NON_TRANSFER_PAYMENTS))
    ).isEmpty()
