WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
)
SELECT a.center_id, a.id, a.user_id, c.name, c.kind, c.type_name AS type__name, c.status,
    c.country AS address__country__alpha2
FROM centers_admin a JOIN centers c ON c.id = a.center_id
