SELECT CASE WHEN d.push_type = 'apns' THEN 'ios' ELSE 'android' END AS os, d.os AS version, count(*) AS count
FROM push_device d
WHERE d.push_type IS NOT NULL AND d.os IS NOT NULL
GROUP BY d.push_type, d.os
