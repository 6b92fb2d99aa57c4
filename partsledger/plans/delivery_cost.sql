WITH d AS (
  SELECT order_id, is_delivery IS TRUE AS dl,
    (price_total = 0 AND contains(name, 'Estimated Cost')) AS est,
    CASE WHEN price_total = 0 AND contains(name, 'Estimated Cost')
         THEN TRY_CAST(trim(replace(CASE WHEN strpos(name, '$') > 0 THEN substr(name, strpos(name, '$') + 1) END, ' )', '')) AS DECIMAL(18,2))
         ELSE price_total END AS amount
  FROM sale_order_line)
SELECT order_id,
  CASE WHEN bool_or(dl AND est AND amount IS NULL) THEN NULL
       ELSE CAST(coalesce(sum(CASE WHEN dl THEN amount END), 0) AS DECIMAL(18,2)) END AS delivery,
  NOT coalesce(bool_or(dl AND est AND amount IS NULL), false) AS parse_ok
FROM d GROUP BY order_id
