WITH centers AS (
    SELECT *, CASE WHEN country = 'KR' THEN kind ELSE 'not_kr' END AS label
    FROM (SELECT *, list_min([address.alpha2 FOR address IN addresses]) AS country FROM centers_center)
)
SELECT label AS kind, count(*) AS center_count FROM centers WHERE label IS NOT NULL GROUP BY label
