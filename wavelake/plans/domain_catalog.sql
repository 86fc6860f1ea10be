-- Scales tested per cycle with weight names, major and link status, draws and replicates.
WITH scales AS (SELECT DISTINCT * FROM domain_suffixes),
tested AS (
  SELECT domain, subdomain, scale, CAST(substr(cycle_col, 2, 4) AS INTEGER) AS cycle, suffix
  FROM (UNPIVOT scales ON c2000, c2003, c2006, c2009, c2012, c2015, c2018, c2022 INTO NAME cycle_col VALUE suffix)
)
SELECT cycle, domain, subdomain, scale,
       'w_' || domain || '_student_final' AS final_weights,
       'w_' || domain || '_student_r' AS replicate_weights,
       (domain = 'literacy' AND cycle IN (2000, 2009, 2018)) OR (domain = 'math' AND cycle IN (2003, 2012, 2022))
         OR (domain = 'science' AND cycle IN (2006, 2015)) AS is_major,
       domain = 'literacy' OR (domain = 'math' AND cycle >= 2003) OR (domain = 'science' AND cycle >= 2006)
         OR scale IN ('math_content_shape', 'math_content_change') AS is_linked,
       CASE WHEN cycle >= 2015 THEN 10 ELSE 5 END AS pvs,
       80 AS rws
FROM tested
WHERE suffix IS NOT NULL
