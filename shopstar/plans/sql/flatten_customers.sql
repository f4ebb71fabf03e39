SELECT id AS cliente_id, firstName AS nome, lastName AS sobrenome, age AS idade, gender AS genero,
       address.city AS cidade, address.state AS estado, address.country AS pais,
       company.name AS empresa, company.department AS departamento, company.title AS cargo
FROM users
