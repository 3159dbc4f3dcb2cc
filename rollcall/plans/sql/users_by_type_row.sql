SELECT count(*) FILTER (type = 'admin') AS admin, count(*) FILTER (type = 'teacher') AS teacher,
    count(*) FILTER (type = 'parent') AS parent
FROM users_user WHERE alpha2 IS NOT NULL
