-- DuckDB's edit distance counts bytes, so the three possible edits are spelt out on code points.
WITH sites AS (
    SELECT id, unnest(addresses) AS address,
        translate(replace(name, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM centers_center
),
cuts AS (
    SELECT a.id AS first_id, b.id AS second_id, a.plain AS x, b.plain AS y,
        unnest(range(greatest(length(a.plain), length(b.plain)))) AS kept
    FROM sites a
    JOIN sites b ON a.id < b.id AND a.address.alpha2 = b.address.alpha2 AND a.address.city = b.address.city
    WHERE a.address.city <> '' AND a.plain <> '' AND b.plain <> ''
)
SELECT DISTINCT first_id, second_id, (x <> y)::INTEGER AS distance
FROM cuts
WHERE substr(x, 1, kept) = substr(y, 1, kept) AND (
    substr(x, kept + 2) = substr(y, kept + 2)
    OR substr(x, kept + 2) = substr(y, kept + 1)
    OR substr(x, kept + 1) = substr(y, kept + 2)
)
