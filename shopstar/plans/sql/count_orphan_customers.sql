SELECT count(DISTINCT cliente_id) AS orphan_customers FROM lines l
WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = l.cliente_id)
