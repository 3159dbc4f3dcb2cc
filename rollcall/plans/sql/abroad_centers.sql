WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
)
SELECT id AS center_id, name, kind, type_name AS type__name, status, country AS address__country__alpha2
FROM centers WHERE country <> 'KR' OR country IS NULL
