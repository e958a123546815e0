-- Catalog rows whose address does not start with "<city>, ".
SELECT pwsId, city, address,
       CASE WHEN strpos(address, ', ') > 0 THEN substr(address, 1, strpos(address, ', ') - 1)
            ELSE address END AS address_city
FROM station_catalog
WHERE address IS NOT NULL AND city IS NOT NULL AND NOT starts_with(address, city || ', ')
