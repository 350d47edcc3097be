select (2 * grouping(region) + grouping(id_centraltipo))::int as level, region, id_centraltipo, count(*) as plants,
       count(net_mw) as rated_plants, sum(net_mw)::decimal(22, 3) as net_mw
from (${plant_facts})
group by cube (region, id_centraltipo)
having count(*) > 0
