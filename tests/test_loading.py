"""Tests for bulk loads into stores, databases and text files. The invalid rows and lines are synthetic test data."""

from itertools import product

import pyarrow.parquet as pq
import pytest
from footfall.plans.loading.flat_files import (
    LINE_QUARANTINE,
    load_files,
    load_flat_files,
)
from footfall.plans.loading.resume import (
    audit_loads,
    load_pending,
    simulate_interrupted_load,
)
from footfall.schemas import (
    DEVICES,
    EVENT_LOADS,
    EVENTS,
    FLAT_LOADS,
    FLAT_VIEWS,
    LOADED_EVENTS,
    PAGES,
)
from footfall.sources.delimited import read_delimited, write_delimited
from tests.support import (
    event_row,
    get_input_files,
    populate_table,
    make_df,
    page,
    collect_sorted,
    save,
    view,
)

# Rows from loads 0 to 7 are interleaved. Load 3 also has a row that references an unknown page.
PENDING_ROWS = [event_row(n, n % 8) for n in range(40)] + [
    event_row(40, 3, page_id=999)
]
VALID_ROW_IDS = [n for n in range(40) if n % 8 != 3]


def row_ids(df) -> list[int]:
    return sorted(row.row_id for row in df.collect())


def test_interrupted_load_resumes_without_reprocessing_or_duplicates(spark, store):
    populate_table(store, PAGES, [page(1, "/")])
    pending_df = make_df(spark, EVENT_LOADS, PENDING_ROWS)
    simulate_interrupted_load(store, pending_df, waves=3)
    partial_audit = collect_sorted(audit_loads(store))
    files_before_resume = get_input_files(store.read(EVENTS))
    assert 0 < len(partial_audit) < 8 and len(store.unused_folders(EVENTS)) == 1
    assert store.read(EVENTS).count() == sum(
        rows_stored for *_, rows_stored in partial_audit
    )

    load_pending(store, pending_df, waves=2)
    folders_after_resume = store.snapshot().folders
    load_pending(store, pending_df, waves=2)
    assert store.snapshot().folders == folders_after_resume

    expected_audit = [
        (n, 6, "rolled_back", 0) if n == 3 else (n, 5, "committed", 5) for n in range(8)
    ]
    assert collect_sorted(audit_loads(store)) == expected_audit and set(
        partial_audit
    ) < set(expected_audit)
    loaded_df = store.read(LOADED_EVENTS)
    assert row_ids(loaded_df) == VALID_ROW_IDS and loaded_df.select(
        "id"
    ).distinct().count() == len(VALID_ROW_IDS)
    assert files_before_resume < get_input_files(loaded_df)


def test_every_line_is_loaded_or_quarantined_unchanged(spark, store, tmp_path):
    valid_lines = ["\\N\t\tUA\t\\N\tjunk\t-5", '007\t"/a\\t\tua \tphone\t\\N\t\\N']
    invalid_lines = [
        "",
        "1\t/\tUA\tphone\tjunk",
        "1.0\t/\tUA\tphone\tjunk\t5",
        "1\t/\tUKRA\tphone\tjunk\t5",
    ]
    (tmp_path / "views.tsv").write_text(
        "".join(f"{line}\n" for line in invalid_lines + valid_lines)
    )
    loaded_df = load_flat_files(
        spark, str(tmp_path), out_dir=store.path, files=str(tmp_path / "views.tsv")
    )
    assert collect_sorted(loaded_df) == [
        (7, '"/a\\t', "ua ", "phone", None, None),
        (None, "", "UA", None, "junk", -5),
    ]
    assert collect_sorted(store.read(LINE_QUARANTINE)) == [
        ("views.tsv", line) for line in sorted(invalid_lines)
    ]
    load_files(store, str(tmp_path / "views.tsv"))
    assert collect_sorted(store.read(FLAT_VIEWS).select("id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_delimited_export_round_trips_special_characters(spark, tmp_path):
    fragments = ["", "\\", "\t", "\n", "\r", "t", "N", "134", "я"]
    rows = list(
        enumerate([None, *("".join(parts) for parts in product(fragments, repeat=4))])
    )
    write_delimited(make_df(spark, DEVICES, rows), str(tmp_path / "export"))
    round_trip_df = read_delimited(
        spark, str(tmp_path / "export"), DEVICES, escaped=True
    )
    assert (
        collect_sorted(round_trip_df.filter("is_well_formed").select(*DEVICES.columns))
        == rows
    )
