-- Site whose own weather each alias target finally carries: rules applied
-- one rule number at a time, rows of a rule together, chains and overrides.
WITH RECURSIVE holders AS (
  SELECT DISTINCT gtp FROM stations
), rules AS (
  SELECT DISTINCT rule_no, source_gtp, target_gtp FROM site_aliases
), steps AS (
  SELECT rule_no, CAST(row_number() OVER (ORDER BY rule_no) AS BIGINT) AS k
  FROM (SELECT DISTINCT rule_no FROM rules)
), ranked AS (
  SELECT r.*, s.k FROM rules r JOIN steps s USING (rule_no)
), state AS (
  SELECT CAST(0 AS BIGINT) AS k, gtp AS site, gtp AS origin, -1 AS setby FROM holders
  UNION ALL
  SELECT k + 1, site, origin, setby FROM (
    SELECT s.k, c.site, c.origin, c.setby, 
           row_number() OVER (PARTITION BY c.site ORDER BY c.prio DESC) AS rn
    FROM (
      SELECT s.k, unnest(CASE WHEN r.target_gtp IS NULL
                      THEN [{'site': s.site, 'origin': s.origin, 'setby': s.setby, 'prio': 0}]
                      ELSE [{'site': s.site, 'origin': s.origin, 'setby': s.setby, 'prio': 0},
                            {'site': r.target_gtp, 'origin': s.origin, 'setby': r.rule_no, 'prio': 1}] END) AS c
      FROM state s LEFT JOIN ranked r ON r.k = s.k + 1 AND r.source_gtp = s.site
      WHERE s.k < (SELECT coalesce(max(k), 0) FROM steps)
    ) s
  ) WHERE rn = 1
), final AS (
  SELECT site, origin, setby FROM state WHERE k = (SELECT coalesce(max(k), 0) FROM steps)
)
SELECT site AS target_gtp, origin AS origin_gtp, CAST(setby AS INTEGER) AS rule_no
FROM final WHERE setby >= 0
