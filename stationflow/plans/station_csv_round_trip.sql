-- The catalog rows, unchanged, as read back from the CSV.
SELECT pwsId, longitude, latitude, countryCode, country, locId, address, city FROM station_catalog
