-- The merged fact, with those rows left as they were that came in unchanged.
SELECT merged.* REPLACE (
    coalesce(same.load_dttm, merged.load_dttm) AS load_dttm,
    if(same.order_id IS NULL, action, 'kept') AS action
)
FROM merge_fact_order AS merged
LEFT JOIN f_order AS same
    ON same.order_id = merged.old_order_id
    AND same.order_completion_date IS NOT DISTINCT FROM merged.order_completion_date
    AND same.order_status IS NOT DISTINCT FROM merged.order_status
