WITH RECURSIVE moves AS (
    SELECT lag(center_id) OVER (PARTITION BY user_id ORDER BY date_approved, id) AS origin, center_id AS goal
    FROM employments_employment
    WHERE user_id IS NOT NULL AND center_id IS NOT NULL AND date_approved IS NOT NULL
    QUALIFY origin <> goal
),
nodes AS (
    SELECT center_id, count(*) FILTER (arrives) AS moves_in, count(*) FILTER (NOT arrives) AS moves_out,
        count(*) OVER () AS n
    FROM (SELECT unnest([origin, goal]) AS center_id, unnest([false, true]) AS arrives FROM moves)
    GROUP BY center_id
),
ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT r.iteration + 1, r.center_id, r.moves_in, r.moves_out, r.n,
        0.15 / r.n + 0.85 * (
            coalesce(f.received, 0) + sum(CASE WHEN r.moves_out = 0 THEN r.score ELSE 0 END) OVER () / r.n
        )
    FROM ranks r
    LEFT JOIN (
        SELECT goal, sum(score / moves_out) AS received FROM ranks JOIN moves ON origin = center_id GROUP BY goal
    ) f ON f.goal = r.center_id
    WHERE r.iteration < 20
)
SELECT center_id, moves_in, moves_out, score FROM ranks WHERE iteration = 20
