SELECT e.*
FROM employments_employment e JOIN users_user u ON u.id = e.user_id
WHERE u.type = 'teacher' AND u.alpha2 = 'KR' AND u.date_joined >= TIMESTAMP '2023-12-01'
  AND NOT e.is_approved AND e.date_left >= TIMESTAMP '2023-12-01'
QUALIFY row_number() OVER (PARTITION BY e.user_id ORDER BY e.id DESC) = 1
