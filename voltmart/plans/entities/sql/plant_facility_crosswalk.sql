select id as station_id, count(distinct plant.id_central) as candidates,
       case candidates when 0 then 'unmatched' when 1 then 'matched' else 'ambiguous' end as verdict,
       case when candidates = 1 then min(plant.id_central) end as id_central
from (${station_names})
left join (${plant_names}) as plant using (folded)
where id is not null
group by id
