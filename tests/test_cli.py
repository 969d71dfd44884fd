"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pandas as pd
import pytest

from footfall.cli import build_parser, main
from footfall.jobs import get_all_jobs
from footfall.schemas import FLAT_VIEWS, ORDERS
from tests.support import flat_view, save

pytestmark = pytest.mark.usefixtures("spark")


def test_order_report_is_published_printed_and_logged(tmp_path, capsys):
    data_dir = save(
        tmp_path,
        ORDERS,
        [(1, "a", "100", "paid"), (2, "b", "-50", "paid"), (3, "c", "300", "paid")],
    )
    report_path = tmp_path / "out" / "report.txt"
    log_path = tmp_path / "report.log"
    assert (
        main(
            [
                "order_report",
                data_dir,
                "--report-path",
                str(report_path),
                "--log-file",
                str(log_path),
            ]
        )
        == 0
    )
    expected = "Start report\nValid orders: 2\nTotal paid: 400\nAvg amount: 200\n"
    assert capsys.readouterr().out == report_path.read_text() == expected
    assert re.search(
        r"^\[[\d :-]{19}\] \[INFO\] published .*: 3 orders, 2 valid",
        log_path.read_text(),
        re.MULTILINE,
    )


def test_failure_is_logged_and_returns_nonzero_exit_code(tmp_path, capsys):
    report_path = tmp_path / "report.txt"
    unwritable_log_path = tmp_path / "missing" / "report.log"
    report_path.write_text("earlier\n")
    assert (
        main(
            [
                "order_report",
                str(tmp_path),
                "--report-path",
                str(report_path),
                "--log-file",
                str(unwritable_log_path),
            ]
        )
        == 1
    )
    assert "[ERROR] order_report failed" in capsys.readouterr().err
    assert report_path.read_text() == "earlier\n"


def test_options_are_passed_to_job_and_existing_output_is_not_overwritten(tmp_path):
    views = [flat_view(n, n, f"/{n % 2}", country="PL") for n in range(3)]
    args = [
        "top_pages_flat",
        save(tmp_path, FLAT_VIEWS, views),
        "--save",
        str(tmp_path / "top"),
    ]
    assert main([*args, "--country", "PL", "--k", "1"]) == 0
    assert main(args) == 1
    assert pd.read_parquet(tmp_path / "top").values.tolist() == [["/0", 2]]


def test_every_job_is_listed_in_help_and_readme():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    help_text = build_parser(get_all_jobs()).format_help()
    assert [
        name
        for name in get_all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
