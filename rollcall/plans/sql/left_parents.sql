SELECT c.id AS child_id, c.date_birth, c.gender, c.user_id
FROM families_child c
JOIN users_user u ON u.id = c.user_id
JOIN enrollments_enrollment e ON e.child_id = c.id
WHERE u.type = 'parent' AND u.alpha2 = 'KR' AND u.date_joined >= TIMESTAMP '2023-12-01'
  AND NOT e.is_approved AND e.date_left >= TIMESTAMP '2023-12-01'
QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY c.id) = 1
