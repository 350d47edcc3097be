with located as (
    select id_central, zone, (east * 1000)::hugeint as x, (north * 1000)::hugeint as y
    from (${plant_facts})
    where east > 0 and north > 0 and regexp_full_match(zone, '[0-9]{2}[A-Z]')
), pairs as (
    select here.id_central, there.id_central as other,
           (here.x - there.x) * (here.x - there.x) + (here.y - there.y) * (here.y - there.y) as squared
    from located as here join located as there using (zone)
    where other != here.id_central and squared <= 2000000::hugeint * 2000000
)
select id_central, zone, count(other) as neighbours, first(other order by squared, other) as nearest_id,
       sqrt(min(squared)) / 1000 as distance_m
from located left join pairs using (id_central)
group by all
