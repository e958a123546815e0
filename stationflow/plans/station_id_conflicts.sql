-- Ids listed under two or more distinct addresses.
SELECT pwsId, count(*) AS n_rows,
       list_sort(list(DISTINCT address) FILTER (WHERE address IS NOT NULL)) AS addresses
FROM station_catalog
GROUP BY pwsId
HAVING count(DISTINCT address) >= 2
