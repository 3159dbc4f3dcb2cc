WITH posts AS (
    SELECT * FROM activity_log
    WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
),
cards AS (
    SELECT c.id AS center_id, c.kind,
        (SELECT count(DISTINCT a.user_id) FROM centers_admin a WHERE a.center_id = c.id) AS admins,
        (SELECT count(DISTINCT e.user_id) FROM employments_employment e
         WHERE e.center_id = c.id AND e.is_approved AND e.date_left IS NULL) AS teachers,
        (SELECT count(DISTINCT e.child_id) FROM enrollments_enrollment e
         WHERE e.center_id = c.id AND e.is_approved AND e.date_left IS NULL) AS children,
        (SELECT count(DISTINCT p.event_id) FROM posts p
         WHERE p.center = c.id AND p.log_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31') AS posts
    FROM centers_center c
)
SELECT center_id, kind, admins, teachers, children, children / nullif(teachers, 0) AS children_per_teacher,
    posts, rank() OVER (PARTITION BY kind ORDER BY posts DESC) AS rank_in_kind
FROM cards
