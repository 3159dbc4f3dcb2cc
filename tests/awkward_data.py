"""Small edge-case input tables that satisfy only the constraints the schemas guarantee.

All data is synthetic. Values are drawn from short lists, so ties and boundary cases are common,
and every foreign key is skewed so that one id accounts for about a third of the rows.
"""

from __future__ import annotations

import random
import unicodedata
from datetime import datetime, timedelta

from pyspark.sql.types import StructField

from rollcall.settings import SOLD_STATUSES
from rollcall.sources.schemas import (
    DEDUP_KEYS,
    DATE,
    DRAFT_FILTERS,
    FLAG,
    LONG,
    SCHEMAS,
    TEXT,
    TIME,
)
from tests.support import at, day

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "007",
    "null",
    "NA",
    'say "hi", ok',
    "back\\slash\\",
    "a\nb",
    "c\r\nd",
    "한글 🙂",
]

ROW_COUNTS = {
    "centers_center": 40,
    "users_user": 150,
    "centers_admin": 50,
    "employments_employment": 250,
    "families_child": 120,
    "enrollments_enrollment": 250,
    "push_device": 150,
    "activity_log": 2500,
    "order_item": 200,
    "order_table": 80,
    "refund": 80,
    "workspace": 90,
}

FOREIGN_KEY_TARGETS = {
    "center": "centers_center",
    "center_id": "centers_center",
    "user_id": "users_user",
    "user_pk": "users_user",
    "child_id": "families_child",
    "order_id": "order_table",
    "item_id": "order_item",
    "ws_id": "workspace",
}

# The last timestamp falls in a daylight saving time gap in America/New_York.
BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "2017-12-01",
        "2022-12-31",
        "2023-05-01",
        "2023-07-01",
        "2023-08-01",
        "2023-10-17",
        "2023-11-01",
        "2023-12-01",
        "2023-12-01",
        "2024-01-01",
        "2024-01-15",
        "2024-01-25",
        "2024-02-01",
        "2023-03-12 02:00",
    )
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, -15, 15, 30, 45, 24 * 60, 168 * 60)
]
MICROSECOND_OFFSETS = [timedelta(microseconds=count) for count in (0, 0, 0, -1, 1)]

LOG_DAYS = [
    day(text)
    for text in (
        "2023-11-01 2023-11-30 2023-12-01 2023-12-04 2023-12-15 2023-12-31 2024-01-01 "
        "2024-01-12 2024-01-13 2024-01-15 2024-01-15 2024-01-16 2024-01-17"
    ).split()
]

COLUMN_VALUES = {
    "alpha2": ["KR"] * 6 + ["JP", "US", "kr", ""],
    "city": ["서울", "서울", "Busan", ""],
    "kind": [
        "daycare",
        "daycare",
        "Daycare",
        "kinder",
        "kinder ",
        "academy",
        "not_kr",
        "a.`b`",
        "",
    ],
    "type": [
        "parent",
        "parent",
        "teacher",
        "teacher",
        "admin",
        "Teacher",
        "all",
        "admin,teacher",
        "",
    ],
    "name": [
        "Sun",
        "S un",
        "sunn",
        "son",
        "Sün",
        "SÜn",
        "해님",
        "햇님",
        "해님🙂",
        "a",
        "b",
        "ab",
        "ba",
        " ",
    ],
    "phone": ["000", "", "-", "٣"] * 3
    + [f"0{n}{dash}5" for n in range(40) for dash in ("", "-")],
    "device_id": ["00", "", "015", "0\n"] + [f"d{n}" for n in range(40)],
    "push_type": ["apns", "apns", "APNS", "fcm", "gcm", ""],
    "os": ["13", "13 ", "17.2", "", "🙂", "￿"],
    "log_date": LOG_DAYS,
    "menu": ["report", "report", "album", "notice", "chat", "Report", ""],
    "action": ["create", "create", "create", "read", "read", "CREATE", ""],
    "post_id": [1] * 10 + list(range(2, 22)),
    "product_status": [
        *SOLD_STATUSES,
        "주문 취소",
        "배송완료",
        unicodedata.normalize("NFD", "배송 완료"),
    ],
    "status": ["completed", "completed", "Completed", "open", ""],
    "task_progress": ["100%", "100%", "50%", "-"],
    "device_os": ["ios", "iOS", "android", "unknown"],
    **{name: ["Y", "Y", "N", "y", ""] for name in ("in_cart", *DRAFT_FILTERS)},
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = {
        table: [7, -(2**63), 2**63 - 1, 0, -3, *range(10, size + 5)]
        for table, size in ROW_COUNTS.items()
    }

    def generate_timestamp() -> datetime:
        return (
            rng.choice(BASE_TIMESTAMPS)
            + rng.choice(TIME_OFFSETS)
            + rng.choice(MICROSECOND_OFFSETS)
        )

    def generate_value(column: StructField) -> object:
        if rng.random() < 0.1:
            return None
        if column.name in FOREIGN_KEY_TARGETS:
            parent_ids = ids[FOREIGN_KEY_TARGETS[column.name]]
            return (
                parent_ids[0]
                if rng.random() < 0.35
                else rng.choice([*parent_ids, 9001, 9002])
            )
        if column.name in COLUMN_VALUES:
            return rng.choice(COLUMN_VALUES[column.name])
        if column.name == "addresses":
            fields = column.dataType.elementType
            return [
                {field.name: generate_value(field) for field in fields}
                for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
            ]
        values_by_type = {
            LONG: [0, 1, 1, 2, -5, 69_400, 10**12 + 1],
            TEXT: EDGE_CASE_TEXTS,
            FLAG: [True, False],
        }
        values_by_type |= {
            TIME: [generate_timestamp()],
            DATE: [generate_timestamp().date()],
        }
        return rng.choice(values_by_type[column.dataType])

    def generate_rows(table: str) -> list[dict]:
        schema = SCHEMAS[table]
        keys = [{schema.names[0]: key} for key in ids[table]]
        if table == "activity_log":
            keys = [key | {"log_date": rng.choice(LOG_DAYS)} for key in keys]
        if table == "workspace":
            keys = [
                key | {"modified_at": ts}
                for key in keys
                for ts in sorted({generate_timestamp(), generate_timestamp()})
            ]
        rows = [
            {column.name: generate_value(column) for column in schema} | key
            for key in keys
        ]
        if table in DEDUP_KEYS:
            rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
        rng.shuffle(rows)
        return rows

    return {table: generate_rows(table) for table in ROW_COUNTS}
