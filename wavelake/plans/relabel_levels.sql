-- Sex and immigration categories on one label set.
SELECT cycle, cnt AS economy_iso, schoolid AS school_oid, stidstd AS student_oid,
       CASE gender WHEN '1' THEN 'Female' WHEN '2' THEN 'Male' END AS sex,
       CAST(NULL AS VARCHAR) AS immigrant_generation
FROM wave_2000
UNION ALL
SELECT cycle, cnt, schoolid, stidstd, gender,
       CASE WHEN cycle = 2003 THEN CASE immig WHEN '1' THEN 'Native' WHEN '2' THEN 'First-Generation' WHEN '3' THEN 'Second-Generation' END
            WHEN cycle = 2022 THEN CASE immig WHEN '1' THEN 'Native' WHEN '2' THEN 'Second-Generation' WHEN '3' THEN 'First-Generation' END
            WHEN immig IN ('Native', 'Second-Generation', 'First-Generation') THEN immig END
FROM wave_records
