-- Connected groups of ids sharing an address or a location id; the group is named by its least id.
WITH RECURSIVE ids AS (
    SELECT DISTINCT pwsId FROM station_catalog
), edges AS (
    SELECT DISTINCT a.pwsId AS a, b.pwsId AS b
    FROM station_catalog a JOIN station_catalog b
      ON a.pwsId <> b.pwsId AND (a.address = b.address OR a.locId = b.locId)
), reach(id, r) AS (
    SELECT pwsId, pwsId FROM ids
    UNION
    SELECT e.b, reach.r FROM reach JOIN edges e ON e.a = reach.id
), groups AS (
    SELECT id AS pwsId, min(r) AS group_id FROM reach GROUP BY id
)
SELECT pwsId, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
