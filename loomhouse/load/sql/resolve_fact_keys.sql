-- Staged rows under the ids of the stored dimensions.
SELECT
    good.product_id, seller.craftsman_id, buyer.customer_id,
    order_created_date, order_completion_date, order_status
FROM consolidate_sources
JOIN d_product AS good USING (product_name, product_description, product_price)
JOIN d_craftsman AS seller USING (craftsman_name, craftsman_email)
JOIN d_customer AS buyer USING (customer_name, customer_email)
