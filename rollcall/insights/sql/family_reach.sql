WITH stays AS (
    SELECT e.center_id, c.user_id, date_approved::DATE AS since, coalesce(date_left::DATE, DATE '9999-12-31') AS till
    FROM enrollments_enrollment e JOIN families_child c ON c.id = e.child_id
    WHERE e.center_id IS NOT NULL AND c.parent_id IS NOT NULL AND c.user_id IS NOT NULL
),
months AS (SELECT DISTINCT date_trunc('month', log_date)::DATE AS log_month FROM activity_log)
SELECT center_id, log_month, count(DISTINCT s.user_id) AS families, count(DISTINCT l.user_id) AS reached,
    reached / families AS reach
FROM stays s
JOIN months ON since <= till AND since <= last_day(log_month) AND till >= log_month
LEFT JOIN (SELECT * FROM activity_log WHERE action = 'read' AND menu IN ('report', 'album', 'notice')) l
    ON l.user_id = s.user_id AND l.center = center_id
    AND date_trunc('month', log_date) = log_month AND log_date BETWEEN since AND till
GROUP BY center_id, log_month
