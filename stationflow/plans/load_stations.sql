-- The catalog rows, unchanged, as loaded into the station table.
SELECT pwsId, longitude, latitude, countryCode, country, locId, address, city FROM station_catalog
