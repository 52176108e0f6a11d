"""Regression tests for the physical plan properties that determine job performance at scale."""

import re
from functools import partial

import pytest

from tallyrail.catalog import all_jobs
from tallyrail.flows import PAYMENTS
from tallyrail.operators import offsets
from tallyrail.operators.totals import look_up
from tallyrail.outputs import FlowOutputs, get_store_table
from tallyrail.plans.inputs import read_messages
from tallyrail.plans.totals import overwrite_store
from tallyrail.session import conf_defaults
from tallyrail.sources.warehouse import Snapshot
from tallyrail.streaming import activity, limits, once, pass_through
from tests.support import START, StreamInput, as_dict, at, numbered, payment


@pytest.fixture
def plan(spark, recorded, no_broadcast, capsys):
    def explain(job_name):
        full_plan_conf = {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
        with conf_defaults(spark, full_plan_conf):
            all_jobs()[job_name](spark, recorded).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("payments_routed", 1, 0),
        ("sales_routed", 1, 0),
        ("payments_decode", 1, 0),
        ("account_balances", 1, 1),
        ("account_net_positions", 1, 1),
        ("account_pair_netting", 1, 1),
        ("sales_stage_audit", 1, 1),
        ("flows_hourly_volume", 2, 2),
    ],
)
def test_scan_and_shuffle_counts(plan, name, scans, shuffles):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (
        scans,
        shuffles,
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("account_balances")
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_text
    ).groups()
    assert all(
        predicate in pushed_filters
        for predicate in ("In(rails", "In(currency", "IsNotNull(amount)")
    )
    assert (
        read_schema
        == "struct<amount:bigint,currency:string,from_account:string,rails:string>"
    )
    assert "partial_sum" in plan_text


def test_filters_on_event_columns_do_not_reparse_json(plan):
    assert plan("payments_stage_audit").count("from_json(StructField(paymentId") == 1


def test_ranking_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_senders_per_rail"))


@pytest.mark.parametrize(
    "name",
    [
        "sales_running_total",
        "payments_velocity",
        "topic_offset_gaps",
        "balance_lookup_as_of",
    ],
)
def test_event_windows_are_partitioned_by_slice(plan, name):
    windows = [line for line in plan(name).splitlines() if "- Window " in line]
    assert windows
    assert all("_slice" in window for window in windows)


def test_small_lookup_does_not_shuffle_large_store(spark, folder, capsys):
    outputs = FlowOutputs(spark, folder, PAYMENTS)
    accounts_df = spark.range(20_000).selectExpr(
        "string(id) as account_id", "id as balance"
    )
    for _ in range(2):
        with outputs.warehouse.commit() as commit:
            commit.upsert(get_store_table(PAYMENTS), accounts_df)
    requests_df = spark.range(-1, 2).selectExpr(
        "id as request_id", "string(id) as account_id"
    )

    with conf_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        result_df = look_up(requests_df, outputs.totals(), PAYMENTS)
        result_df.explain()
        assert as_dict(result_df, "request_id", "balance") == {-1: None, 0: 0, 1: 2}
    plan_text = capsys.readouterr().out
    assert (
        plan_text.index("partial_sum")
        < plan_text.index("LeftSemi")
        < plan_text.index("FileScan")
    )


def get_scanned_buckets_and_filters(df) -> tuple[set[str], str]:
    """Return the buckets a DataFrame scans and its pushed-down filters."""
    with conf_defaults(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan_text = df._jdf.queryExecution().executedPlan().toString()
    buckets = set(re.findall(r"bucket=\d+", " ".join(df.inputFiles())))
    return buckets, " ".join(re.findall(r"PushedFilters: (.*), ReadSchema", plan_text))


@pytest.fixture
def store(spark, folder):
    accounts_df = spark.range(200).selectExpr(
        "string(id) as account_id", "id as balance"
    )
    return overwrite_store(accounts_df, FlowOutputs(spark, folder, PAYMENTS))


@pytest.fixture
def reads(monkeypatch):
    """Record the scanned buckets and pushed-down filters of each ``Snapshot.read`` call."""
    scans, original_read = [], Snapshot.read

    def read_and_record(*args):
        df = original_read(*args)
        scans.append(get_scanned_buckets_and_filters(df))
        return df

    monkeypatch.setattr(Snapshot, "read", read_and_record)
    return scans


def test_point_lookup_scans_one_bucket(store):
    buckets, pushed_filters = get_scanned_buckets_and_filters(store.entry_of("7"))
    assert len(buckets) == 1 < len(get_scanned_buckets_and_filters(store.totals())[0])
    assert "EqualTo(account_id,7)" in pushed_filters


def test_request_batch_scans_only_requested_accounts(
    spark, tmp_path, run, store, reads
):
    request = {"request_id": 1, "requested_at": START, "account_id": "7"}
    start_query = partial(once.start_answering, run=run, store=store)
    StreamInput(spark, tmp_path / "in", "balance_requests").feed(start_query, [request])
    ((buckets, pushed_filters),) = reads
    assert len(buckets) == 1 and "EqualTo(account_id,7)" in pushed_filters


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (limits.start_limit_alerts, "EqualTo(account_id,7)"),
        (activity.start_burst_alerts, "In(hour"),
        (pass_through.start_pass_throughs, "In(hour"),
    ],
)
def test_small_batch_prunes_history_scan(spark, tmp_path, run, reads, start, expected):
    days = [*range(20), 7]
    events = numbered(
        payment(5, str(day), event_time=at(days=day, hours=12)) for day in days
    )
    stream_input = StreamInput(spark, tmp_path / "in", "payment_events")
    stream_input.feed(partial(start, run=run), events[:-1], events[-1:])
    buckets, pushed_filters = reads[-1]
    assert len(buckets) == 1 and expected in pushed_filters


@pytest.mark.parametrize("pushed_ranges", [1, 64])
def test_start_offsets_are_pushed_down(spark, recorded, monkeypatch, pushed_ranges):
    monkeypatch.setattr(offsets, "PUSHED_RANGES", pushed_ranges)
    messages_df = read_messages(spark, recorded, PAYMENTS)
    filtered_df = offsets.filter_from_offsets(
        messages_df, spark.sql("values (0L, 300L), (1L, 700L)")
    )
    assert (
        "GreaterThanOrEqual(msg_offset,300)"
        in get_scanned_buckets_and_filters(filtered_df)[1]
    )
    expected_df = messages_df.where(
        "partition_id in (0, 1) and msg_offset >= 300 + 400 * partition_id"
    )
    assert filtered_df.count() == expected_df.count() > 0
