SELECT barrio_id, barrio_label, airbnb_neighbourhood, distrito_id, distrito_label,
       'Barcelona' AS ciudad
FROM area_crosswalk
