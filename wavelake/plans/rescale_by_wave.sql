-- Age in years: sentinels 9997 and 9999 are missing; 2000 delivers months.
SELECT cycle, cnt AS economy_iso, schoolid AS school_oid, stidstd AS student_oid,
       CASE WHEN age IN (9997, 9999) THEN NULL
            WHEN cycle = 2000 THEN age / 12.0 ELSE age END AS age
FROM (SELECT cycle, cnt, schoolid, stidstd, age FROM wave_2000
      UNION ALL SELECT cycle, cnt, schoolid, stidstd, age FROM wave_records)
