-- Census dwellings and persons per SA4 projected by residential address growth since 2021-08-10.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY address_detail_pid
                               ORDER BY date_last_modified DESC NULLS LAST, date_created DESC NULLS LAST,
                                        confidence DESC NULLS LAST) AS rn
  FROM address_detail
), addr AS (
  SELECT * FROM ranked WHERE rn = 1 AND alias_principal = 'P' AND confidence > -1
), blocks AS (
  SELECT mb_2021_pid, CAST(mb_2021_code AS BIGINT) AS code, sa4_code,
         mb_category IN ('Residential', 'Primary Production', 'Other') AS res
  FROM mesh_blocks
), now_blk AS (
  SELECT l.address_detail_pid, min(b.code) AS code
  FROM address_mesh_block l JOIN blocks b USING (mb_2021_pid)
  WHERE l.date_retired IS NULL GROUP BY 1
), base_blk AS (
  SELECT l.address_detail_pid, min(b.code) AS code
  FROM address_mesh_block l JOIN blocks b USING (mb_2021_pid)
  WHERE l.date_created <= DATE '2021-08-10' AND (l.date_retired IS NULL OR l.date_retired > DATE '2021-08-10')
  GROUP BY 1
), cat AS (SELECT DISTINCT code, sa4_code, res FROM blocks),
now_cnt AS (
  SELECT c.sa4_code, count(*) AS n, count(*) FILTER (WHERE c.res) AS r
  FROM addr a JOIN now_blk USING (address_detail_pid) JOIN cat c USING (code) GROUP BY 1
), base_cnt AS (
  SELECT c.sa4_code, count(*) AS n, count(*) FILTER (WHERE c.res) AS r
  FROM addr a JOIN base_blk USING (address_detail_pid) JOIN cat c USING (code)
  WHERE a.date_created <= DATE '2021-08-10' AND (a.date_retired IS NULL OR a.date_retired > DATE '2021-08-10')
  GROUP BY 1
), census AS (
  SELECT sa4_code, CAST(sum(dwellings) AS BIGINT) AS d, CAST(sum(persons) AS BIGINT) AS p
  FROM mesh_blocks GROUP BY 1
)
SELECT census.sa4_code,
       coalesce(base_cnt.n, 0) AS address_count_base, coalesce(now_cnt.n, 0) AS address_count_now,
       coalesce(now_cnt.n, 0) - coalesce(base_cnt.n, 0) AS address_diff,
       coalesce(base_cnt.r, 0) AS residential_base, coalesce(now_cnt.r, 0) AS residential_now,
       coalesce(now_cnt.r, 0) - coalesce(base_cnt.r, 0) AS residential_diff,
       d AS dwellings_base, p AS persons_base,
       CASE WHEN coalesce(base_cnt.r, 0) <> 0 THEN CAST(ceil(d * now_cnt.r / base_cnt.r) AS BIGINT) END AS dwellings_now,
       CASE WHEN coalesce(base_cnt.r, 0) <> 0 THEN CAST(ceil(p * now_cnt.r / base_cnt.r) AS BIGINT) END AS persons_now
FROM census LEFT JOIN base_cnt USING (sa4_code) LEFT JOIN now_cnt USING (sa4_code)
