SELECT order_id, array_to_string([
    if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
    FOR field IN [order_id, order_date::VARCHAR, customer_id, customer_region, product_id, product_name, category,
        quantity::VARCHAR, unit_price::VARCHAR, unit_cost::VARCHAR, discount_pct::VARCHAR,
        if(returned, 'True', 'False'), return_reason]
], ',') AS csv_record
FROM booked_orders
