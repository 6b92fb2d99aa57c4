WITH RECURSIVE contacts AS (
  SELECT id AS partner_id, 'e:' || lower(trim(email)) AS contact FROM res_partner
  WHERE email IS NOT NULL AND trim(email) <> ''
  UNION
  SELECT id, 'p:' || ph FROM (
    SELECT id, CASE WHEN length(d) = 11 AND starts_with(d, '1') THEN substr(d, 2) ELSE d END AS ph
    FROM (SELECT id, regexp_replace(split_part(phone, ' ext.', 1), '[^0-9]', '', 'g') AS d FROM res_partner
          WHERE phone IS NOT NULL))
  WHERE length(ph) >= 10),
links AS (SELECT DISTINCT a.partner_id AS src, b.partner_id AS dst FROM contacts a JOIN contacts b USING (contact)),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst),
grp AS (SELECT src AS partner_id, min(dst) AS group_id FROM reach GROUP BY src),
sized AS (SELECT partner_id, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM grp)
SELECT partner_id, group_id, size FROM sized WHERE size >= 2
