-- The result of places.places_near_terrain, stated for DuckDB.
SELECT fid AS place_fid, geonameid, featurecode,
    sqrt((longitude - lon) * (longitude - lon) + (latitude - lat) * (latitude - lat)) AS distance
FROM places JOIN gazetteer ON lon BETWEEN longitude - 0.2 AND longitude + 0.2
WHERE featureclass = 'T' AND distance <= 0.1
    AND abs(longitude) <= 180 AND abs(latitude) <= 90 AND abs(lon) <= 180 AND abs(lat) <= 90
