WITH RECURSIVE managed AS (
    SELECT DISTINCT user_id, center_id FROM centers_admin WHERE center_id IN (SELECT id FROM centers_center)
),
ties AS (SELECT DISTINCT a.center_id AS one, b.center_id AS other FROM managed a JOIN managed b USING (user_id)),
reach (center_id, reached) AS (
    SELECT id, id FROM centers_center
    UNION
    SELECT center_id, other FROM reach JOIN ties ON one = reached
)
SELECT center_id, min(reached) AS chain_id, count(*) AS chain_size FROM reach GROUP BY center_id
