SELECT a.id AS first_id, b.id AS second_id, a.child_id,
    greatest(a.date_approved, b.date_approved) AS overlap_start,
    least(a.date_left, b.date_left) AS overlap_end,
    coalesce(a.center_id = b.center_id, false) AS same_center
FROM enrollments_enrollment a JOIN enrollments_enrollment b ON a.child_id = b.child_id AND a.id < b.id
WHERE a.date_approved IS NOT NULL AND b.date_approved IS NOT NULL
  AND (overlap_end IS NULL OR overlap_start < overlap_end)
