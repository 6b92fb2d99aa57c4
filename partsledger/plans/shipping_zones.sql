SELECT id AS state_id, code,
  code IN ('PA', 'TN', 'SD', 'IN', 'IL', 'KS', 'IA', 'KY', 'MI', 'MN', 'MO', 'NE', 'WI', 'WV', 'OH') AS express,
  code IN ('PA', 'TN', 'SD', 'IN', 'IL', 'KS', 'IA', 'KY', 'MI', 'MN', 'MO', 'NE', 'WI', 'WV', 'OH') AS second_day,
  code IN ('SD', 'IN', 'IL', 'KS', 'IA', 'MI', 'MN', 'MO', 'NE', 'WI', 'ND', 'OH') AS expedited
FROM res_country_state WHERE country_id = 233
