SELECT * FROM enrollments_enrollment
