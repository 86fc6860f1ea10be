-- Identifier columns of both deliveries under canonical names, values unchanged.
SELECT cycle, country AS economy_id, cnt AS economy_iso, cnt, stratid AS stratum_id,
       schoolid AS cntschid, stidstd AS cntstuid, subnatio, CAST(NULL AS VARCHAR) AS stratum,
       langtest AS lang_of_test
FROM wave_2000
UNION ALL
SELECT cycle, country, cnt, cnt, strat_code, schoolid, stidstd, subnatio, stratum, langtest
FROM wave_records
