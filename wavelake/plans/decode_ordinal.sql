-- Parental education on the seven ordered ISCED levels: codes in 2000, exact labels later.
WITH levels(pos, label) AS (VALUES (0, 'None'), (1, 'ISCED 1'), (2, 'ISCED 2'), (3, 'ISCED 3B, C'),
                                   (4, 'ISCED 3A, ISCED 4'), (5, 'ISCED 5B'), (6, 'ISCED 5A, 6'))
SELECT w.cycle, w.cnt AS economy_iso, w.schoolid AS school_oid, w.stidstd AS student_oid,
       m.label AS mothers_isced, f.label AS fathers_isced
FROM wave_2000 w
LEFT JOIN levels m ON w.misced = m.pos
LEFT JOIN levels f ON w.fisced = f.pos
UNION ALL
SELECT w.cycle, w.cnt, w.schoolid, w.stidstd, m.label, f.label
FROM wave_records w
LEFT JOIN levels m ON w.misced = m.label
LEFT JOIN levels f ON w.fisced = f.label
