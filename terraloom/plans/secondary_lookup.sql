-- Building-to-unit links of a known join type whose ends are not retired addresses.
WITH codes AS (
  SELECT code, min(name) AS name FROM authority_codes WHERE aut_table = 'ps_join_type_aut' GROUP BY code
), retired AS (
  SELECT DISTINCT address_detail_pid FROM address_detail WHERE confidence = -1
)
SELECT ps.primary_secondary_pid, ps.primary_pid, ps.secondary_pid, c.name AS join_type
FROM primary_secondary ps
JOIN codes c ON CAST(ps.ps_join_type_code AS VARCHAR) = c.code
WHERE ps.primary_pid NOT IN (SELECT address_detail_pid FROM retired)
  AND ps.secondary_pid NOT IN (SELECT address_detail_pid FROM retired)
