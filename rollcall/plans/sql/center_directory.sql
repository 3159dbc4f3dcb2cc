SELECT c.id AS center_id, c.created, c.name, c.kind, c.type_name AS type__name, c.phone,
    c.portal_code AS portal_center__code, p.address.alpha2 AS address__country__alpha2,
    p.address.state AS address__state, p.address.city AS address__city,
    a.user_id AS admin__user_id, c.status
FROM centers_center c
LEFT JOIN (SELECT id, unnest(addresses) AS address FROM centers_center) p ON p.id = c.id
LEFT JOIN centers_admin a ON a.center_id = c.id
