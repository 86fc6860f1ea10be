-- 2000 immigration category from the birthplaces of student, mother and father.
WITH b AS (
  SELECT cycle, cnt, schoolid, stidstd,
         CASE st16q01 WHEN '<Country of Test>' THEN TRUE WHEN 'Another country' THEN FALSE END AS s,
         CASE st16q02 WHEN '<Country of Test>' THEN TRUE WHEN 'Another country' THEN FALSE END AS m,
         CASE st16q03 WHEN '<Country of Test>' THEN TRUE WHEN 'Another country' THEN FALSE END AS f
  FROM wave_2000
)
SELECT cycle, cnt AS economy_iso, schoolid AS school_oid, stidstd AS student_oid,
       CASE CAST(s AS INTEGER) + CAST((m OR f) AS INTEGER)
            WHEN 0 THEN 'First-Generation' WHEN 1 THEN 'Second-Generation' WHEN 2 THEN 'Native' END AS immigrant_generation
FROM b
