-- Lookup sheets with their row and column counts.
SELECT 'country_names' AS "table", count(*) AS rows, 4 AS columns FROM country_names
UNION ALL SELECT 'economies', count(*), 3 FROM economies
UNION ALL SELECT 'subnations', count(*), 11 FROM subnations
UNION ALL SELECT 'strata_lists', count(*), 3 FROM strata_lists
UNION ALL SELECT 'region_rules', count(*), 7 FROM region_rules
UNION ALL SELECT 'domain_suffixes', count(*), 11 FROM domain_suffixes
UNION ALL SELECT 'isced_years', count(*), 7 FROM isced_years
UNION ALL SELECT 'memberships', count(*), 4 FROM memberships
UNION ALL SELECT 'population_sheet', count(*), 27 FROM population_sheet
