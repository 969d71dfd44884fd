"""Tests for the order reports and the order feed. The malformed amounts and payloads are synthetic."""

from decimal import Decimal

import pytest

from footfall.plans.orders.feed import (
    FEED_QUARANTINE,
    ID_BLOCK_SIZE,
    LATEST_ORDERS,
    summarize_feed,
    upsert_orders,
)
from footfall.plans.orders.reports import (
    ORDER_RUNS,
    order_run_metrics,
    report_net_total,
    report_orders,
)
from footfall.schemas import ORDER_FEED, ORDERS
from footfall.sources.store import Update
from tests.support import (
    TaskFailure,
    columns,
    inject_task_failure,
    get_input_files,
    make_df,
    collect_sorted,
    save,
)


def make_orders(paid, pending=()) -> list[tuple]:
    amounts = [(amount, "paid") for amount in paid] + [
        (amount, "pending") for amount in pending
    ]
    return [
        (order_id, "buyer", str(amount), status)
        for order_id, (amount, status) in enumerate(amounts)
    ]


SMALL_ORDER_SET = make_orders(paid=[100, -50, 300], pending=[200])
LARGE_ORDER_SET = make_orders(
    paid=[100, -50, 300, 150, 0, 250, 180, -20, 90, 400, 300], pending=[200, 120, 50]
)


@pytest.mark.parametrize(
    ("rows", "figures", "net_total"),
    [
        pytest.param(SMALL_ORDER_SET, ("2", "400", "200"), "350", id="four orders"),
        pytest.param(
            LARGE_ORDER_SET, ("8", "1770", "221.25"), "1700", id="fourteen orders"
        ),
        pytest.param(
            make_orders(["-0.50", "free"]), ("0", "0", "N/A"), "-0.5", id="none valid"
        ),
        pytest.param(
            make_orders(["199.999"]),
            ("1", "200.00", "200.00"),
            "199.999",
            id="nearly whole",
        ),
        pytest.param(
            make_orders(["9" * 18 + ".9999999"]),
            ("1", 10**18, 10**18),
            10**18,
            id="rounded up to the limit",
        ),
    ],
)
def test_order_and_net_total_reports_write_expected_text(
    spark, store, tmp_path, rows, figures, net_total
):
    orders = make_df(spark, ORDERS, rows)
    path = tmp_path / "new folder" / "report.txt"
    text = "Start report\nValid orders: {}\nTotal paid: {}\nAvg amount: {}\n".format(
        *figures
    )
    assert collect_sorted(report_orders(store, orders, str(path))) == list(
        enumerate(text.splitlines(), 1)
    )
    assert path.read_text() == text
    assert collect_sorted(report_net_total(orders, str(path))) == [
        (Decimal(net_total), f"Total paid = {net_total}")
    ]
    assert path.read_text() == f"Total paid = {net_total}\n"


def test_report_accepts_minimal_schema_with_double_amounts(spark, store, tmp_path):
    orders = columns(
        spark,
        [(0.1, "paid"), (0.2, "paid"), (float("nan"), "paid")],
        amount="double",
        status="string",
    )
    assert (3, "Total paid: 0.30") in collect_sorted(
        report_orders(store, orders, str(tmp_path / "report.txt"))
    )


def test_failed_run_preserves_previous_report_and_history(spark, store, tmp_path):
    path = tmp_path / "report.txt"
    report_orders(store, make_df(spark, ORDERS, SMALL_ORDER_SET), str(path))
    with pytest.raises(TaskFailure):
        report_orders(
            store,
            inject_task_failure(make_df(spark, ORDERS, LARGE_ORDER_SET), "id = 9"),
            str(path),
        )
    assert "Valid orders: 2\n" in path.read_text()
    assert collect_sorted(
        store.read(ORDER_RUNS).select("input_count", "valid_count")
    ) == [(4, 2)]


def test_failed_history_commit_preserves_previous_report(
    spark, store, tmp_path, monkeypatch
):
    def fail_commit(update):
        raise OSError("the disk is full")

    path = tmp_path / "report.txt"
    path.write_text("earlier\n")
    monkeypatch.setattr(Update, "commit", fail_commit)
    with pytest.raises(OSError, match="full"):
        report_orders(store, make_df(spark, ORDERS, SMALL_ORDER_SET), str(path))
    assert path.read_text() == "earlier\n"


def test_history_retains_previous_runs(spark, store, tmp_path):
    for rows in (SMALL_ORDER_SET, LARGE_ORDER_SET):
        latest = order_run_metrics(
            spark, save(tmp_path / str(len(rows)), ORDERS, rows), out_dir=store.path
        )
    expected_runs = [(4, 2, 400, 200.0, 350, 50), (14, 8, 1770, 221.25, 1700, 70)]
    assert collect_sorted(latest) == expected_runs[1:]
    assert collect_sorted(store.read(ORDER_RUNS).drop("run_at")) == expected_runs


def test_malformed_payloads_are_quarantined_once(spark, store):
    payloads = [
        '{"amount": "2.5", "status": "paid"}',
        '{"amount": true, "status": "paid"}',
        '{"amount": 3',
        "[]",
        None,
    ]
    feed = make_df(spark, ORDER_FEED, list(enumerate(payloads)))
    for _ in range(2):
        assert collect_sorted(summarize_feed(store, feed)) == [
            (5, 3, 1, Decimal("2.5"), 2.5)
        ]
    assert collect_sorted(store.read(FEED_QUARANTINE)) == [
        (seq, payloads[seq], "malformed") for seq in (2, 3, 4)
    ]


def test_upsert_ignores_stale_and_replayed_records(spark, store):
    high_id = 5 * ID_BLOCK_SIZE
    first = [
        (5, '{"id": 1, "amount": 9, "status": "paid"}'),
        (2, '{"id": 2, "user": "a"}'),
        (3, f'{{"id": {high_id}}}'),
    ]
    second = [
        (4, '{"id": 1, "user": "b", "status": "pending"}'),
        (6, '{"id": 2, "amount": "1e1"}'),
        (7, '{"id": "2"}'),
    ]
    high_id_files = []
    for records in (first, second, second):
        with store.update() as update:
            upsert_orders(update, make_df(spark, ORDER_FEED, records))
        high_id_files.append(get_input_files(update.read(LATEST_ORDERS, [5])))
    latest = collect_sorted(store.read(LATEST_ORDERS).drop("shelf"))
    assert latest == [
        (1, 5, None, 9, "paid"),
        (2, 6, None, 10, None),
        (high_id, 3, None, None, None),
    ]
    assert collect_sorted(store.read(FEED_QUARANTINE)) == [(7, '{"id": "2"}', "no_id")]
    assert high_id_files[0] and high_id_files[0] == high_id_files[2]
