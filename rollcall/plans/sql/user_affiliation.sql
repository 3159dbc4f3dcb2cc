WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
),
links AS (
    SELECT user_id, center_id, 'admin' AS role, 1 AS tier, row_number() OVER (ORDER BY id) AS place
    FROM centers_admin
    UNION ALL
    SELECT user_id, center_id, 'teacher', 2, row_number() OVER (ORDER BY id DESC)
    FROM employments_employment
    UNION ALL
    SELECT c.user_id, e.center_id, 'parent', 3, row_number() OVER (ORDER BY c.id, e.id)
    FROM enrollments_enrollment e JOIN families_child c ON c.id = e.child_id
),
affiliation AS (
    SELECT user_id, center_id, role
    FROM links
    WHERE user_id IS NOT NULL AND center_id IN (SELECT id FROM centers_center)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY tier, place) = 1
)
SELECT user_id, center_id, name, kind, type_name AS type__name, status, country AS address__country__alpha2
FROM affiliation JOIN centers ON id = center_id
