WITH tmpl AS (SELECT id AS product_tmpl_id, coalesce(free_to_use, 0) AS free, list_min(product_variant_ids) AS pid
              FROM product_template),
rc AS (SELECT m.id AS move_id, t.product_tmpl_id, t.free, m.product_uom_qty AS q, m.price_unit, m.date
       FROM stock_move m JOIN tmpl t ON m.product_id = t.pid
       WHERE t.free > 0 AND m.state = 'done' AND contains(m.reference, 'IN/') AND starts_with(m.origin, 'P')
         AND m.price_unit IS NOT NULL AND m.price_unit <> 0),
b AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY product_tmpl_id ORDER BY date DESC, move_id DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM rc),
t AS (SELECT product_tmpl_id, move_id, price_unit,
        CAST(CASE WHEN before >= free THEN 0 WHEN before + q < free THEN trunc(q)
                  ELSE trunc(free) - trunc(before) END AS DECIMAL(14,3)) AS taken FROM b)
SELECT product_tmpl_id, move_id, taken, price_unit FROM t WHERE taken > 0
