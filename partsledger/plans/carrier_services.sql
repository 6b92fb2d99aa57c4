WITH names AS (SELECT DISTINCT delivery_name FROM delivery_prices),
b AS (SELECT delivery_name,
        CASE WHEN starts_with(delivery_name, 'Amazon ') THEN substr(delivery_name, 8) ELSE delivery_name END AS body
      FROM names),
s AS (SELECT delivery_name, ends_with(body, ' Signature Required') AS signature,
        CASE WHEN ends_with(body, ' Signature Required') THEN substr(body, 1, length(body) - 19) ELSE body END AS service
      FROM b),
codes(service, carrier_code, service_code) AS (VALUES
  ('UPS Ground', 'ups', 'ups_ground'),
  ('USPS First Class Mail', 'stamps_com', 'usps_first_class_mail'),
  ('USPS Priority Mail', 'stamps_com', 'usps_priority_mail'),
  ('UPS 2nd Day Air®', 'ups', 'ups_2nd_day_air'),
  ('Fedex 2nd Day', 'fedex', 'fedex_2day'))
SELECT s.delivery_name, s.service, s.signature, c.carrier_code, c.service_code
FROM s LEFT JOIN codes c USING (service)
