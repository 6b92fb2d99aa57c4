s1 AS (SELECT *, len(tok) AS n,
         CASE WHEN tok[1] IN ('PS', 'PS2', 'PS3', 'PS4', 'PS5', 'PSF', 'PSD', 'PSW', 'PC', 'PC2', 'PC3', 'PC4',
                              'PC5', 'PC6', 'PCF') THEN 1 ELSE 0 END AS v FROM sk),
s2 AS (SELECT *, CASE WHEN n - v >= 1 AND regexp_full_match(tok[n], '[0-9]+') THEN 1 ELSE 0 END AS r FROM s1),
s3 AS (SELECT *, n - v - r - 1 AS btw, CASE WHEN n - v - r - 1 >= 1 THEN tok[n - r - 1] END AS ct FROM s2),
s4 AS (SELECT *, CASE WHEN length(ct) <= 4 AND substr(ct, 1, 1) IN ('q', 'Q') THEN 1 ELSE 0 END AS c FROM s3),
s5 AS (SELECT *, btw - c AS rl, CASE WHEN contains(sku, 'W-R-') THEN 2 ELSE 1 END AS bl FROM s4)
