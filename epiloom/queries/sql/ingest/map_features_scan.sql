SELECT feature_id, layer, status, feature ->> '$.properties.name' AS name,
    if(status = 'ok', kind, NULL) AS geometry_type, len(kept) AS n_positions,
    list_min([p.x FOR p IN kept]) AS min_lon, list_min([p.y FOR p IN kept]) AS min_lat,
    list_max([p.x FOR p IN kept]) AS max_lon, list_max([p.y FOR p IN kept]) AS max_lat
FROM (SELECT *, if(status = 'ok', points, NULL) AS kept FROM {{ checked_features }})
