"""Synthetic test dataset with six centers, in which each row exercises one business rule."""

from tests.support import make_records


def _make_addresses(*countries: str) -> list[dict]:
    return [{"alpha2": country} for country in countries]


TINY_SERVICE = {
    "centers_center": make_records(
        "id kind addresses",
        (1, "daycare", _make_addresses("KR")),
        (2, "kinder", _make_addresses("KR")),
        (3, "daycare", _make_addresses("KR", "JP")),
        (4, None, _make_addresses("KR")),
        (5, None, None),
        (6, "academy", _make_addresses("KR")),
    ),
    "centers_admin": make_records(
        "id user_id center_id", (0, 12, 99), (1, 10, 1), (2, 11, 1), (3, 12, 2)
    ),
    "users_user": make_records(
        "id type alpha2 date_joined last_login",
        (
            10,
            "admin",
            "KR",
            "2020-01-01",
            "2024-01-10",
        ),  # also employed at another center
        (11, "admin", "KR", "2020-01-01", None),
        (
            12,
            "admin",
            "KR",
            "2020-01-01",
            "2024-01-10",
        ),  # admin of a deleted center and an inactive one
        (20, "teacher", "KR", "2023-12-01", "2023-12-01"),  # exactly on the cutoff
        (21, "teacher", "KR", "2023-11-30 23:59:59", "2023-11-30 23:59:59"),
        (22, "teacher", "JP", "2023-12-05", "2024-01-10"),  # never approved
        (30, "parent", "KR", "2023-12-10", "2024-01-14"),
        (31, "parent", "KR", "2024-01-02", "2024-01-02"),  # has no center
        (32, "parent", None, "2023-12-10", "2024-01-14"),
        (
            33,
            "parent",
            "KR",
            "2023-12-10",
            "2024-01-14",
        ),  # has left, but still counts as active
        (40, None, "KR", "2020-01-01", "2024-01-10"),
    ),
    "employments_employment": make_records(
        "id teacher_id user_id center_id date_approved is_approved date_left",
        (1, 1, 10, 2, "2020-01-02", True, None),
        (2, 2, 20, 1, "2023-12-02", False, "2023-12-20"),
        (3, 2, 20, 2, "2023-12-21", True, None),
        (4, 3, 21, 4, "2023-12-02", False, "2023-12-20"),
        (5, 4, 22, 3, None, False, "2023-12-20"),
    ),
    "families_child": make_records(
        "id parent_id user_id", (100, 1, 30), (101, 1, 30), (102, 2, 32), (103, 3, 33)
    ),
    "enrollments_enrollment": make_records(
        "id child_id center_id date_approved is_approved date_left",
        (1, 101, 2, "2023-12-11", True, None),
        (2, 100, 1, "2023-12-11", False, "2023-12-20"),
        (3, 102, 1, "2023-12-11", False, "2023-12-20"),
        (4, 103, 5, "2023-12-11", None, "2023-12-20"),
    ),
    "push_device": make_records(
        "id push_type os",
        (1, "apns", "17"),
        (2, "apns", "17"),
        (3, "fcm", "14"),
        (4, "gcm", "14"),
        (5, "fcm", None),
        (6, None, "14"),
    ),
    "activity_log": make_records(
        "event_id log_date menu action center",
        (1, "2024-01-15", "report", "create", 1),
        (2, "2024-01-15", "album", "create", 1),
        (3, "2024-01-15", "report", "read", 2),
        (4, "2024-01-14", "notice", "create", 2),
        (5, "2024-01-15", "notice", "create", 4),
        (6, "2024-01-15", "album", "create", 5),
        (7, "2024-01-15", "chat", "create", 6),
        (8, "2024-01-15", "report", "create", 0),
        (9, "2024-01-15", "report", "create", None),
    ),
}
