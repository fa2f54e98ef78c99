-- Each classified ad with the number of unchanged ads in a row that end with it.
-- uses: scan_changes
SELECT *, count_if(change_type = 'UNCHANGED') OVER (PARTITION BY scan_id, island ORDER BY pos) AS streak
FROM (SELECT *, count_if(change_type <> 'UNCHANGED') OVER (PARTITION BY scan_id ORDER BY pos) AS island
      FROM scan_changes)
