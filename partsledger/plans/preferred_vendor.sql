WITH ranked AS (
  SELECT product_tmpl_id, id AS offer_id, name AS vendor_id, price,
    row_number() OVER (PARTITION BY product_tmpl_id
                       ORDER BY CASE WHEN x_vendor_status = 'primary' THEN 0 ELSE 1 END, id) AS rn
  FROM product_supplierinfo)
SELECT r.product_tmpl_id, r.offer_id, r.vendor_id, p.name AS vendor_name, r.price
FROM ranked r LEFT JOIN res_partner p ON p.id = r.vendor_id WHERE rn = 1
