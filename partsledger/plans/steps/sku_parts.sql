{{steps/sku_tokens}},
s6 AS (SELECT sku,
         CASE WHEN v = 1 THEN tok[1] END AS version,
         CASE WHEN rl >= bl THEN array_to_string(tok[v + 1 : v + bl], '-') END AS brand,
         CASE WHEN rl > bl THEN array_to_string(tok[v + 1 + bl : v + rl], '-') END AS part,
         CASE WHEN c = 1 THEN TRY_CAST(substr(ct, 2) AS INTEGER) ELSE 1 END AS case_qty,
         (c = 0 OR regexp_full_match(coalesce(substr(ct, 2), ''), '[0-9]+')) AS case_ok,
         CASE WHEN n - v - r >= 1 THEN tok[n - r] END AS supplier,
         CASE WHEN r = 1 THEN TRY_CAST(tok[n] AS BIGINT) END AS product_ref
       FROM s5),
s7 AS (SELECT *, coalesce(brand <> '' AND part <> '' AND case_ok AND case_qty IS NOT NULL, false) AS valid FROM s6)
