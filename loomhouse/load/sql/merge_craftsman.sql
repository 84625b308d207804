-- The craftsman dimension after a load. The values of new ids are not fixed.
WITH incoming AS (
    SELECT DISTINCT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email
    FROM consolidate_sources
    QUALIFY craftsman_name IS NULL OR craftsman_email IS NULL OR 1 = row_number() OVER (
        PARTITION BY craftsman_name, craftsman_email
        ORDER BY order_created_date DESC NULLS LAST, craftsman_address DESC NULLS LAST,
            craftsman_birthday DESC NULLS LAST
    )
)
SELECT *, craftsman_id AS old_id, 'kept' AS action
FROM d_craftsman ANTI JOIN incoming USING (craftsman_name, craftsman_email)
UNION ALL
SELECT
    coalesce(craftsman_id, 1e15::BIGINT + row_number() OVER (ORDER BY incoming)), incoming.*,
    TIMESTAMP '2025-01-01 02:00:00', craftsman_id, if(craftsman_id IS NULL, 'inserted', 'updated')
FROM incoming LEFT JOIN d_craftsman USING (craftsman_name, craftsman_email)
