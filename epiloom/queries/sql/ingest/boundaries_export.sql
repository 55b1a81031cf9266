WITH points AS {{ district_vertices }}
SELECT ubigeo, district_name, region, polygon_no, ring_no, vertex_no, x, y
FROM {{ projected_points }}
