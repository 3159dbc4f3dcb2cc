WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
),
links AS (
    SELECT user_id, center_id, 'admin' AS role, 1 AS tier, row_number() OVER (ORDER BY id) AS place
    FROM centers_admin
    UNION ALL
    SELECT user_id, center_id, 'teacher', 2, row_number() OVER (ORDER BY id DESC)
    FROM employments_employment WHERE teacher_id IS NOT NULL
    UNION ALL
    SELECT c.user_id, e.center_id, 'parent', 3, row_number() OVER (ORDER BY c.id, e.id)
    FROM enrollments_enrollment e JOIN families_child c ON c.id = e.child_id WHERE c.parent_id IS NOT NULL
),
affiliation AS (
    SELECT user_id, center_id, role
    FROM links
    WHERE user_id IS NOT NULL AND center_id IN (SELECT id FROM centers_center)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY tier, place) = 1
),
busiest AS (
    SELECT center AS center_id, count(*) AS doc_count
    FROM activity_log
    WHERE log_date = DATE '2024-01-15'
      AND action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
    GROUP BY center
    ORDER BY doc_count DESC, center
    LIMIT 50000
),
considered AS (
    SELECT u.id AS user_id, u.type,
        EXISTS (SELECT 1 FROM centers_admin a JOIN busiest USING (center_id)
                JOIN centers_center c ON c.id = a.center_id WHERE a.user_id = u.id) AS as_admin,
        EXISTS (SELECT 1 FROM employments_employment e
                WHERE e.user_id = u.id AND e.date_approved IS NOT NULL) AS as_teacher,
        EXISTS (SELECT 1 FROM families_child c JOIN enrollments_enrollment e ON e.child_id = c.id
                WHERE c.user_id = u.id AND e.date_approved IS NOT NULL) AS as_parent
    FROM users_user u
    WHERE u.alpha2 IS NOT NULL AND u.last_login >= TIMESTAMP '2023-12-01'
),
roster AS (SELECT * FROM considered WHERE as_admin OR as_teacher OR as_parent),
labelled AS (
    SELECT u.type, CASE WHEN c.id IS NULL THEN 'not_kr' ELSE c.label END AS kind
    FROM users_user u
    LEFT JOIN affiliation a ON a.user_id = u.id
    LEFT JOIN centers c ON c.id = a.center_id
    WHERE u.alpha2 IS NOT NULL
),
user_rows AS (
    SELECT row_number() OVER (ORDER BY kind = 'not_kr', type, kind) - 1 AS doc_id, type, kind, count(*) AS n
    FROM labelled WHERE type IS NOT NULL AND kind IS NOT NULL GROUP BY type, kind
),
center_rows AS (
    SELECT row_number() OVER (ORDER BY label = 'not_kr', label) - 1 AS doc_id, label, count(*) AS n
    FROM centers WHERE label IS NOT NULL GROUP BY label
),
device_rows AS (
    SELECT row_number() OVER (ORDER BY push_type, os) - 1 AS doc_id,
        CASE WHEN push_type = 'apns' THEN 'ios' ELSE 'android' END AS platform, os, count(*) AS n
    FROM push_device WHERE push_type IS NOT NULL AND os IS NOT NULL GROUP BY push_type, os
),
active AS (SELECT label FROM centers JOIN busiest ON center_id = id),
fields (report, doc_id, field, value) AS (
    SELECT 'user_count', doc_id, unnest(['type', 'kind', 'user_count']), unnest([type, kind, n::VARCHAR])
    FROM user_rows
    UNION ALL
    SELECT 'center_count', doc_id, unnest(['kind', 'center_count']), unnest([label, n::VARCHAR])
    FROM center_rows
    UNION ALL
    SELECT 'active_center', 0, label, count(*)::VARCHAR FROM active WHERE label <> 'not_kr' GROUP BY label
    UNION ALL
    SELECT 'active_center', 0, 'not_kr', count(*)::VARCHAR FROM active WHERE label = 'not_kr'
    UNION ALL
    SELECT 'active_user', 0, type, count(*)::VARCHAR FROM roster WHERE type IS NOT NULL GROUP BY type
    UNION ALL
    SELECT 'device_ver', doc_id, unnest(['os', 'version', 'count']), unnest([platform, os, n::VARCHAR])
    FROM device_rows
)
SELECT report || '-2024.01.15' AS index_name, doc_id, field, value FROM fields
