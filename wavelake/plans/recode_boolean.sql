-- Speaks the test language at home: each cycle's item against its own label.
WITH items AS (
  SELECT cycle, cnt, schoolid, stidstd, st17q01 AS item FROM wave_2000
  UNION ALL
  SELECT cycle, cnt, schoolid, stidstd,
         CASE cycle WHEN 2003 THEN st16q01 WHEN 2006 THEN st12q01 WHEN 2009 THEN st19q01
                    WHEN 2012 THEN st25q01 ELSE st022q01ta END
  FROM wave_records
)
SELECT cycle, cnt AS economy_iso, schoolid AS school_oid, stidstd AS student_oid,
       item = CASE WHEN cycle IN (2000, 2003) THEN '<Test language>'
                   WHEN cycle IN (2006, 2009, 2015) THEN 'Language of test'
                   ELSE 'Language of the test' END AS speaks_test_language_at_home
FROM items
