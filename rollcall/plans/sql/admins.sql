SELECT * FROM centers_admin
