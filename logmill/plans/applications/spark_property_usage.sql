SELECT
    property,
    value,
    count(DISTINCT app_id) AS apps,
    apps / (SELECT count(DISTINCT app_id) FROM spark_properties WHERE property = entry.property) AS share
FROM spark_properties AS entry
GROUP BY property, value
