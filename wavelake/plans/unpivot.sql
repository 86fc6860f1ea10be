-- The sub-national sheet as one row per area and cycle, missing codes kept.
SELECT s.country_iso, s.region_iso, s.subnation, c.cycle,
       CASE c.cycle WHEN 2000 THEN s.c2000 WHEN 2003 THEN s.c2003 WHEN 2006 THEN s.c2006 WHEN 2009 THEN s.c2009
                    WHEN 2012 THEN s.c2012 WHEN 2015 THEN s.c2015 WHEN 2018 THEN s.c2018 ELSE s.c2022 END AS subnatio
FROM subnations s
CROSS JOIN (VALUES (2000), (2003), (2006), (2009), (2012), (2015), (2018), (2022)) AS c(cycle)
