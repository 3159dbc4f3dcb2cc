"""Test ingestion of the raw log and the shop's CSV export. All malformed records are synthetic."""

import gzip
import json
from itertools import product

import pytest

from rollcall.jobs.export_load import load_item_export
from rollcall.jobs.log_ingest import ingest_log, log_quarantine, log_table
from rollcall.sources.log_files import LogFolders
from rollcall.sources.shop_exports import HEADERS
from rollcall.sources.tables import Tables
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import at, to_multiset, day, capture_write_plans


def event(event_id, **fields):
    return json.dumps(
        {"event_id": event_id, "menu": "album", "action": "read", "center": 1} | fields
    )


def write_day(root, dir_name, *lines):
    (root / dir_name).mkdir(parents=True, exist_ok=True)
    (root / dir_name / "events.json").write_text("\n".join(lines) + "\n")


def write_export(path, rows, headers=HEADERS["item"], line_end="\n"):
    def format_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else str(value or "")
        )

    defaults = {"order_id": 1, "product_quantity": 1, "product_settle_price": 100}
    lines = [
        ",".join(headers.values()),
        *(
            ",".join(format_field((defaults | row).get(name)) for name in headers)
            for row in rows
        ),
    ]
    path.write_bytes((line_end.join(lines) + line_end).encode())
    return str(path)


def test_ingest_deduplicates_events_and_quarantines_invalid_lines_verbatim(
    spark, tmp_path
):
    malformed = [
        event(2)[:-1],
        event(3) + event(4),
        event(5) + " x",
        event(6) + '],"x":[',
        "",
    ]
    incomplete = [
        event(7, center=None),
        event(8, center="none"),
        "{}",
        "null",
        "[]",
        "7",
    ]
    valid_line = event(
        1, ts="2023-03-12T02:30:00.123456", message='"🙂"\n', menu="", unknown_field=[1]
    )
    write_day(
        tmp_path / "raw",
        "log-2024.01.15",
        valid_line,
        valid_line,
        *malformed,
        *incomplete,
    )
    write_day(tmp_path / "raw", "other-2024.01.16", event(8))
    target_dir = str(tmp_path / "target")

    summary_df = ingest_log(spark, LogFolders(str(tmp_path / "raw")), target_dir)

    assert to_multiset(
        log_quarantine(spark, target_dir).read().select("line", "problem")
    ) == to_multiset(
        [(line, "malformed") for line in malformed]
        + [(line, "incomplete") for line in incomplete]
    )
    assert summary_df.collect() == [(day("2024-01-15"), 13, 5, 6, 1, 1, 4)]
    assert log_table(spark, target_dir).read().collect() == [
        (
            1,
            day("2024-01-15"),
            at("2023-03-12 02:30:00.123456"),
            "",
            "read",
            1,
            None,
            None,
            '"🙂"\n',
        )
    ]


def test_ingest_deduplicates_across_files_and_partitions_by_date_in_one_shuffle(
    spark, tmp_path, monkeypatch, like_a_cluster
):
    for dir_name, part in product(["log-2024.01.15", "log-2024.01.16"], range(3)):
        (tmp_path / "raw" / dir_name).mkdir(parents=True, exist_ok=True)
        text = "\n".join(
            event(event_id) for event_id in range(part * 10, part * 10 + 20)
        )
        (tmp_path / "raw" / dir_name / f"{part}.json.gz").write_bytes(
            gzip.compress(text.encode())
        )
    plans = capture_write_plans(monkeypatch, "parquet")

    summary_df = ingest_log(spark, LogFolders(str(tmp_path / "raw")), str(tmp_path))

    log_dates = [day("2024-01-15"), day("2024-01-16")]
    assert to_multiset(summary_df) == to_multiset(
        (log_date, 60, 0, 0, 20, 40, 0) for log_date in log_dates
    )
    assert to_multiset(
        log_table(spark, str(tmp_path)).read().select("log_date", "event_id")
    ) == to_multiset(product(log_dates, range(40)))
    assert [
        plan.count("Exchange")
        for path, plan in plans.items()
        if "/activity_log/" in path
    ] == [1]


def test_ingest_accepts_numeric_strings_and_missing_optional_fields(spark, tmp_path):
    minimal_line = json.dumps({"menu": "album", "action": "create", "center": 3})
    write_day(
        tmp_path / "raw",
        "log-2024.01.15",
        event(1, center="12"),
        event(2, ts="noon"),
        minimal_line,
        minimal_line,
    )
    ingest_log(spark, LogFolders(str(tmp_path / "raw")), str(tmp_path))
    loaded_df = log_table(spark, str(tmp_path)).read()
    assert to_multiset(loaded_df.select("center", "ts")) == to_multiset(
        [(12, None), (1, None), (3, None), (3, None)]
    )


def test_csv_load_detects_line_endings_per_file(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for item_id, line_end in enumerate(["\n", "\r\n", "\n"], 1):
        row = {"item_id": item_id, "product_option": "a\r\nb\nc", "ws_id": 7}
        write_export(
            tmp_path / "raw" / f"items {item_id}.csv", [row], line_end=line_end
        )
    loaded_df = load_item_export(spark, str(tmp_path / "raw"), str(tmp_path / "target"))
    assert to_multiset(loaded_df.select(*row)) == to_multiset(
        (item_id, "a\r\nb\nc", 7) for item_id in (1, 2, 3)
    )


def test_reingesting_date_overwrites_only_its_partition(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    target_dir = str(tmp_path / "target")
    write_day(raw_dir, "log-2024.01.15", event(1), "torn")
    write_day(raw_dir, "log-2024.01.16", event(2), "torn")
    ingest_log(spark, LogFolders(str(raw_dir)), target_dir)

    write_day(raw_dir, "log-2024.01.16", event(3))
    ingest_log(spark, LogFolders(str(raw_dir)), target_dir, [day("2024-01-16")])

    assert to_multiset(
        log_table(spark, target_dir).read().select("event_id")
    ) == to_multiset([(1,), (3,)])
    assert log_quarantine(spark, target_dir).read().select("log_date").collect() == [
        (day("2024-01-15"),)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_load_preserves_text_and_distinguishes_null_from_empty_string(
    spark, tmp_path, line_end
):
    special_char_texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('"\\,\r\n\t\0 ', repeat=length)
    ]
    texts = [*EDGE_CASE_TEXTS, *special_char_texts, None, "\\N", "#1", "x" * 30_000]
    rows = [
        {"item_id": n, "product_option": text, "username": text}
        for n, text in enumerate(texts, 1)
    ]
    path = write_export(tmp_path / "items.csv", rows, line_end=line_end)
    loaded_df = load_item_export(spark, path, str(tmp_path / "target"))
    assert to_multiset(loaded_df.select(*rows[0])) == to_multiset(
        list(row.values()) for row in rows
    )


def test_invalid_order_lines_are_quarantined_with_first_failure_reason(spark, tmp_path):
    rows = [
        {"item_id": 1, "order_date": "2023-03-12 02:30:00"},
        {"item_id": 1, "order_date": "2023-03-12 02:30:00"},
        {"item_id": 2, "order_id": None, "product_quantity": None},
        {"item_id": 3, "product_quantity": -1, "product_settle_price": None},
        {"item_id": 4, "product_settle_price": None},
        {"item_id": 5, "pages": "many"},
    ]
    load_item_export(spark, write_export(tmp_path / "items.csv", rows), str(tmp_path))

    loaded_df = Tables(spark, tmp_path).order_lines
    assert loaded_df.select("item_id", "order_date").collect() == [
        (1, at("2023-03-12 02:30"))
    ]
    quarantined_rows = sorted(
        spark.read.parquet(str(tmp_path / "order_item_quarantine")).collect()
    )
    assert [row.outcome for row in quarantined_rows] == [
        "no_order",
        "bad_quantity",
        "no_amount",
        "malformed",
    ]
    assert '"many"' in quarantined_rows[-1].unparsed_text


@pytest.mark.parametrize(
    "change",
    [
        {"user_id": "User ID.1", "username": "User ID"},
        {"pages": "Sheets"},
        {"extra": "Extra"},
    ],
)
def test_csv_load_fails_on_unexpected_headers(spark, tmp_path, change):
    path = write_export(
        tmp_path / "items.csv", [{"item_id": 1}], HEADERS["item"] | change
    )
    with pytest.raises(Exception, match="CSV header"):
        load_item_export(spark, path, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()
