-- Per-cycle clean, cut and pad of raw stratum, school and student ids.
WITH raw AS (
  SELECT cycle, country, cnt, stratid AS strat, schoolid, stidstd, CAST(NULL AS VARCHAR) AS stratum FROM wave_2000
  UNION ALL
  SELECT cycle, country, cnt, strat_code, schoolid, stidstd, stratum FROM wave_records
),
cut AS (
  SELECT *,
    CASE WHEN cycle = 2000 THEN strat
         WHEN cycle <= 2009 THEN right(strat, 4)
         ELSE right(regexp_replace(strat, '[^0-9]', '', 'g'), 4) END AS s_id,
    CASE WHEN cycle = 2000 THEN right(schoolid, 3)
         WHEN cycle <= 2009 THEN schoolid
         WHEN cycle = 2012 THEN right(schoolid, 5)
         ELSE right(schoolid, 4) END AS sc_id,
    CASE WHEN cycle <= 2012 THEN stidstd ELSE right(stidstd, 5) END AS st_id
  FROM raw
)
SELECT cycle, cnt AS economy_iso, schoolid AS school_oid, stidstd AS student_oid,
       CASE WHEN length(s_id) >= 5 THEN s_id ELSE lpad(s_id, 5, '0') END AS stratum_id,
       CASE WHEN cycle BETWEEN 2003 AND 2012 OR length(sc_id) >= 5 THEN sc_id ELSE lpad(sc_id, 5, '0') END AS school_id,
       st_id AS student_id,
       coalesce(stratum, country || ': ' || substr(schoolid, 1, 2)) AS stratum
FROM cut
