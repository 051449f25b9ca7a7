-- Lower and upper house state electorates in effect on 2026-11-15.
SELECT gid, bdy_pid, name, 'lower' AS house, state_pid, dt_gazetd, eff_start, eff_end, geom_wkb
FROM boundary_layers
WHERE layer = 'se' AND (class_code IS NULL OR class_code <> '3')
  AND (eff_end > DATE '2027-02-15' OR (eff_end IS NULL AND eff_start <= DATE '2027-02-15'))
UNION ALL
SELECT gid, bdy_pid, name, 'upper', state_pid, dt_gazetd, eff_start, eff_end, geom_wkb
FROM boundary_layers
WHERE layer = 'se' AND class_code = '3' AND state_pid NOT IN ('1', '4')
  AND (eff_end > DATE '2027-02-15' OR (eff_end IS NULL AND eff_start <= DATE '2026-11-15'))
