SELECT role, id AS stay_id, center_id, CASE
        WHEN date_left < date_approved THEN 'left_before_approval'
        WHEN is_approved AND date_approved IS NULL THEN 'approved_without_date'
        WHEN is_approved AND date_left IS NOT NULL THEN 'approved_after_leaving'
        WHEN NOT is_approved AND date_approved IS NOT NULL AND date_left IS NULL THEN 'ended_without_date'
    END AS problem
FROM (
    SELECT 'teacher' AS role, * FROM employments_employment
    UNION ALL BY NAME
    SELECT 'child' AS role, * FROM enrollments_enrollment
)
WHERE problem IS NOT NULL
