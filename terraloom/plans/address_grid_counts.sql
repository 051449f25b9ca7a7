-- Live principal addresses per 0.001-degree grid cell (halves away from zero).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY address_detail_pid
                               ORDER BY date_last_modified DESC NULLS LAST, date_created DESC NULLS LAST,
                                        confidence DESC NULLS LAST) AS rn
  FROM address_detail
), addr AS (
  SELECT address_detail_pid FROM ranked WHERE rn = 1 AND alias_principal = 'P' AND confidence > -1
), pt AS (
  SELECT address_detail_pid, arg_min(longitude, address_default_geocode_pid) AS lon,
         arg_min(latitude, address_default_geocode_pid) AS lat,
         min(address_default_geocode_pid) AS pid
  FROM address_default_geocode
  WHERE date_retired IS NULL AND longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1
), first_pt AS (
  SELECT g.address_detail_pid, g.longitude AS lon, g.latitude AS lat
  FROM address_default_geocode g JOIN pt ON g.address_default_geocode_pid = pt.pid
)
SELECT CAST(round(lon, 3) AS DECIMAL(6,3)) AS longitude, CAST(round(lat, 3) AS DECIMAL(5,3)) AS latitude,
       count(*) AS address_count
FROM addr JOIN first_pt USING (address_detail_pid)
WHERE lon IS NOT NULL AND lat IS NOT NULL
GROUP BY 1, 2
