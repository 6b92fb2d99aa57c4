fp AS (SELECT sku, CASE WHEN valid THEN brand END AS brand, CASE WHEN valid THEN part END AS part,
         CASE WHEN valid THEN case_qty END AS case_qty, valid FROM s7)
,
it AS (SELECT d.orderId, CAST(u.pos - 1 AS INTEGER) AS item_index, u.i.sku AS sku
       FROM d, unnest(d.items) WITH ORDINALITY AS u(i, pos)),
active AS (SELECT id, default_code, x_sub_part_numbers, list_min(product_variant_ids) AS variant
           FROM product_template WHERE active = true),
code_hits AS (SELECT default_code AS key, count(*) AS n, arg_min(id, id) AS tmpl FROM active
              WHERE default_code IS NOT NULL GROUP BY 1),
sub_hits AS (SELECT s AS key, count(*) AS n, arg_min(id, id) AS tmpl
             FROM (SELECT id, unnest(list_distinct(x_sub_part_numbers)) AS s FROM active) WHERE s IS NOT NULL GROUP BY 1),
al AS (SELECT m.x_name AS brand, arg_min(b.x_short_name, m.id) AS code
       FROM x_brand_mapping m JOIN x_brands b ON b.id = m.x_brand GROUP BY 1),
r AS (SELECT it.orderId, it.item_index, fp.valid, h.key IS NULL AND al.code IS NOT NULL AS aliased,
        CASE WHEN h.key IS NULL THEN coalesce(al.code, fp.brand) ELSE fp.brand END || '-' || fp.part AS key
      FROM it LEFT JOIN fp ON fp.sku = it.sku LEFT JOIN code_hits h ON h.key = fp.brand || '-' || fp.part
      LEFT JOIN al ON al.brand = fp.brand),
res AS (SELECT r.orderId, r.item_index,
          CASE WHEN ch.n = 1 THEN ch.tmpl WHEN sh.n = 1 THEN sh.tmpl END AS product_tmpl_id,
          CASE WHEN ch.n = 1 THEN if(r.aliased, 'alias', 'code') WHEN sh.n = 1 THEN 'substitute' END AS method,
          coalesce(ch.n, 0) <> 1 AND coalesce(sh.n, 0) > 1 AS ambiguous
        FROM r LEFT JOIN code_hits ch ON ch.key = r.key AND r.valid LEFT JOIN sub_hits sh ON sh.key = r.key AND r.valid)
