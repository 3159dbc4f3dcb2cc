SELECT id, push_type, CASE WHEN push_type = 'apns' THEN 'ios' ELSE 'android' END AS platform FROM push_device
