SELECT id AS center_id, created, name, kind, type_name AS type__name, portal_code AS portal_center__code, status
FROM centers_center
