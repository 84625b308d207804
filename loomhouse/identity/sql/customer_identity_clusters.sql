-- Each account with the smallest account that it reaches by shared email, or shared name and birthday.
WITH RECURSIVE cleaned AS (
    SELECT
        {'origin': origin, 'id': customer_id} AS account,
        nullif(lower(trim(customer_name, ' ')), '') AS full_name,
        nullif(lower(trim(customer_email, ' ')), '') AS email,
        nullif(customer_birthday, '1900-01-01') AS birthday
    FROM (SELECT 'dwh' AS origin, * FROM d_customer UNION ALL BY NAME SELECT 'ext' AS origin, * FROM ext_customers)
), links AS (
    SELECT a.account AS reached, b.account AS neighbour FROM cleaned AS a JOIN cleaned AS b USING (email)
    UNION ALL SELECT a.account, b.account FROM cleaned AS a JOIN cleaned AS b USING (full_name, birthday)
), reach AS (
    SELECT account, account AS reached FROM cleaned
    UNION SELECT account, neighbour FROM reach JOIN links USING (reached)
)
SELECT
    account.origin, account.id AS customer_id,
    min(reached).origin AS person_origin, min(reached).id AS person_id, count(*) AS accounts
FROM reach
GROUP BY account
