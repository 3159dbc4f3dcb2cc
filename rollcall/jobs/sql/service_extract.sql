WITH centers AS (
    SELECT c.id, c.created, c.name, c.kind, c.type_name, c.phone, c.portal_code,
        p.address.alpha2, p.address.state, p.address.city, a.user_id, c.status
    FROM centers_center c
    LEFT JOIN (SELECT id, unnest(addresses) AS address FROM centers_center) p ON p.id = c.id
    LEFT JOIN centers_admin a ON a.center_id = c.id
),
measured (extract_name, row_count, key_count, filled) AS (
    SELECT 'centers', count(*), count(DISTINCT id), [UNPACK(count(COLUMNS(*)))] FROM centers
    UNION ALL
    SELECT 'users', count(*), count(DISTINCT id), [UNPACK(count(COLUMNS(*)))]
    FROM users_user WHERE alpha2 IS NOT NULL
    UNION ALL
    SELECT 'children', count(*), count(DISTINCT id), [UNPACK(count(COLUMNS(* EXCLUDE (parent_id))))]
    FROM families_child WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT 'employments', count(*), count(DISTINCT id), [UNPACK(count(COLUMNS(*)))]
    FROM employments_employment WHERE teacher_id IS NOT NULL
    UNION ALL
    SELECT 'enrollments', count(*), count(DISTINCT id), [UNPACK(count(COLUMNS(*)))] FROM enrollments_enrollment
    UNION ALL
    SELECT 'devices', count(*), count(DISTINCT id), [UNPACK(count(COLUMNS(*)))] FROM push_device
    UNION ALL
    SELECT 'admins', count(*), count(DISTINCT id), [UNPACK(count(COLUMNS(*)))] FROM centers_admin
)
SELECT extract_name, row_count, key_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM measured
