WITH ended AS (
    SELECT user_id, 'teacher' AS type, date_left FROM employments_employment WHERE NOT is_approved
    UNION ALL
    SELECT c.user_id, 'parent', e.date_left
    FROM enrollments_enrollment e JOIN families_child c ON c.id = e.child_id WHERE NOT e.is_approved
),
members AS (
    SELECT date_trunc('month', u.date_joined)::DATE AS join_month, u.type,
        EXISTS (SELECT 1 FROM ended e WHERE e.user_id = u.id AND e.type = u.type
                AND date_diff('month', u.date_joined::DATE, e.date_left::DATE) IN (0, 1)) AS has_left
    FROM users_user u
    WHERE u.type IN ('teacher', 'parent') AND u.alpha2 = 'KR' AND u.date_joined IS NOT NULL
)
SELECT join_month, type, count(*) AS joiners, count(*) FILTER (has_left) AS leavers,
    leavers / joiners AS leave_rate
FROM members GROUP BY join_month, type
