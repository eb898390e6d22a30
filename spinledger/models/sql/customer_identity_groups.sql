WITH RECURSIVE contacts AS (
    SELECT id, unnest([
        'cpf ' || cpf,
        'mail ' || nullif(lower(stripped(email)), ''),
        'phone ' || nullif(regexp_replace(telefone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM silver_customers
    WHERE id IS NOT NULL
),
reached (id, other) AS (
    SELECT id, id FROM contacts
    UNION
    SELECT reached.id, theirs.id
    FROM reached
    JOIN contacts AS own ON own.id = reached.other
    JOIN contacts AS theirs ON theirs.contact = own.contact
)
SELECT id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY id
