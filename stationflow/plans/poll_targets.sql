-- Id and address of every catalog row.
SELECT pwsId AS station_id, address FROM station_catalog
