SELECT id AS order_id, x_marketplace_name AS marketplace, coalesce(x_customer_delivery_paid, 0)::DECIMAL(18,2) AS paid
FROM sale_order WHERE state = 'done' AND x_marginality IS NULL
