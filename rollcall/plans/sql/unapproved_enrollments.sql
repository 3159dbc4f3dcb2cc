SELECT * FROM enrollments_enrollment WHERE is_approved = false
