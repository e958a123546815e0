-- The catalog as eight text columns with the header line as a data row.
SELECT 'pwsId' AS _c0, 'longitude' AS _c1, 'latitude' AS _c2, 'countryCode' AS _c3, 'country' AS _c4,
       'locId' AS _c5, 'address' AS _c6, 'city' AS _c7
UNION ALL
SELECT pwsId, CAST(longitude AS VARCHAR), CAST(latitude AS VARCHAR), countryCode, country, locId, address, city
FROM station_catalog
