select id_centraltipo,
       row_number() over (partition by id_centraltipo order by net_mw desc, id_propietario)::int as owner_rank,
       id_propietario, plants, net_mw, net_mw::double / sum(net_mw) over (partition by id_centraltipo) as market_share
from (
    select id_centraltipo, id_propietario, count(*) as plants, sum(net_mw)::decimal(22, 3) as net_mw
    from (${plant_facts})
    where id_centraltipo is not null and id_propietario is not null and net_mw > 0
    group by all
)
qualify owner_rank <= 10
