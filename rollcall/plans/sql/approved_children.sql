SELECT * FROM families_child
WHERE id IN (SELECT child_id FROM enrollments_enrollment WHERE date_approved IS NOT NULL)
