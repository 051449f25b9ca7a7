-- Row counts of each dated raw table now and as of the previous release date.
SELECT table_name, new_count - old_count AS difference, new_count, old_count FROM (
  SELECT 'address_detail' AS table_name, count(*) AS new_count,
         count(*) FILTER (WHERE date_created <= DATE '2026-08-15'
                          AND (date_retired IS NULL OR date_retired > DATE '2026-08-15')) AS old_count
  FROM address_detail
  UNION ALL
  SELECT 'address_default_geocode', count(*),
         count(*) FILTER (WHERE date_created <= DATE '2026-08-15'
                          AND (date_retired IS NULL OR date_retired > DATE '2026-08-15'))
  FROM address_default_geocode
  UNION ALL
  SELECT 'address_site_geocode', count(*),
         count(*) FILTER (WHERE date_created <= DATE '2026-08-15'
                          AND (date_retired IS NULL OR date_retired > DATE '2026-08-15'))
  FROM address_site_geocode
  UNION ALL
  SELECT 'address_alias', count(*),
         count(*) FILTER (WHERE date_created <= DATE '2026-08-15'
                          AND (date_retired IS NULL OR date_retired > DATE '2026-08-15'))
  FROM address_alias
  UNION ALL
  SELECT 'primary_secondary', count(*),
         count(*) FILTER (WHERE date_created <= DATE '2026-08-15'
                          AND (date_retired IS NULL OR date_retired > DATE '2026-08-15'))
  FROM primary_secondary
  UNION ALL
  SELECT 'address_mesh_block', count(*),
         count(*) FILTER (WHERE date_created <= DATE '2026-08-15'
                          AND (date_retired IS NULL OR date_retired > DATE '2026-08-15'))
  FROM address_mesh_block
  UNION ALL
  SELECT 'street_locality', count(*),
         count(*) FILTER (WHERE date_created <= DATE '2026-08-15'
                          AND (date_retired IS NULL OR date_retired > DATE '2026-08-15'))
  FROM street_locality
  UNION ALL
  SELECT 'locality', count(*),
         count(*) FILTER (WHERE date_created <= DATE '2026-08-15'
                          AND (date_retired IS NULL OR date_retired > DATE '2026-08-15'))
  FROM locality
)
