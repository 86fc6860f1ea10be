-- The higher of the two parental ISCED levels by level order, unknown values skipped.
WITH levels(pos, label) AS (VALUES (0, 'None'), (1, 'ISCED 1'), (2, 'ISCED 2'), (3, 'ISCED 3B, C'),
                                   (4, 'ISCED 3A, ISCED 4'), (5, 'ISCED 5B'), (6, 'ISCED 5A, 6')),
ranks AS (
  SELECT w.cycle, w.cnt, w.schoolid, w.stidstd, m.pos AS mp, f.pos AS fp
  FROM wave_2000 w LEFT JOIN levels m ON w.misced = m.pos LEFT JOIN levels f ON w.fisced = f.pos
  UNION ALL
  SELECT w.cycle, w.cnt, w.schoolid, w.stidstd, m.pos, f.pos
  FROM wave_records w LEFT JOIN levels m ON w.misced = m.label LEFT JOIN levels f ON w.fisced = f.label
)
SELECT r.cycle, r.cnt AS economy_iso, r.schoolid AS school_oid, r.stidstd AS student_oid, l.label AS highest_isced
FROM ranks r LEFT JOIN levels l ON l.pos = greatest(r.mp, r.fp)
