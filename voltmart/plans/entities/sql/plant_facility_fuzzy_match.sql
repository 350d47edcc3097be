select station_name, plant_name, levenshtein(station_name, plant_name)::int as distance
from (select distinct folded as station_name from (${station_names}))
join (select distinct folded as plant_name from (${plant_names}))
  on length(plant_name) between length(station_name) - 2 and length(station_name) + 2
where distance <= 2
