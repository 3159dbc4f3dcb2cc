WITH links AS (
    SELECT user_id, center_id, 'admin' AS role, 1 AS tier, row_number() OVER (ORDER BY id) AS place
    FROM centers_admin
    UNION ALL
    SELECT user_id, center_id, 'teacher', 2, row_number() OVER (ORDER BY id DESC)
    FROM employments_employment
    UNION ALL
    SELECT c.user_id, e.center_id, 'parent', 3, row_number() OVER (ORDER BY c.id, e.id)
    FROM enrollments_enrollment e JOIN families_child c ON c.id = e.child_id
),
held AS (
    SELECT user_id, string_agg(role, ',' ORDER BY tier) AS roles, count(*) AS role_count
    FROM (SELECT DISTINCT user_id, role, tier FROM links) GROUP BY user_id
)
SELECT u.id AS user_id, u.type, h.roles,
    (SELECT count(DISTINCT l.center_id) FROM links l WHERE l.user_id = u.id) AS centers
FROM users_user u JOIN held h ON h.user_id = u.id
WHERE h.role_count > 1 OR h.roles IS DISTINCT FROM u.type
