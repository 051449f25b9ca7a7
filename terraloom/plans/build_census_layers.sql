-- Census area hierarchy rolled up from mesh blocks, one row per (level, code).
WITH st AS (SELECT code, min(name) AS state FROM authority_codes WHERE aut_table = 'state' GROUP BY code),
b AS (SELECT m.*, st.state FROM mesh_blocks m LEFT JOIN st ON m.state_pid = st.code),
lv AS (
  SELECT 'mb' AS area_level, mb_2021_code AS code, mb_category AS name, sa1_code AS parent_code, * FROM b
  UNION ALL SELECT 'sa1', sa1_code, NULL, sa2_code, * FROM b
  UNION ALL SELECT 'sa2', sa2_code, sa2_name, sa3_code, * FROM b
  UNION ALL SELECT 'sa3', sa3_code, sa3_name, sa4_code, * FROM b
  UNION ALL SELECT 'sa4', sa4_code, sa4_name, gcc_code, * FROM b
  UNION ALL SELECT 'gcc', gcc_code, gcc_name, NULL, * FROM b
)
SELECT area_level, code, min(name) AS name, min(parent_code) AS parent_code, min(state) AS state,
       count(*) AS block_count, sum(area_sqm) AS area_sqm, CAST(sum(dwellings) AS BIGINT) AS dwellings,
       CAST(sum(persons) AS BIGINT) AS persons
FROM lv GROUP BY area_level, code
