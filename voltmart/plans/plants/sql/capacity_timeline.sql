select *, (sum(added_mw) over (partition by id_centraltipo order by start_year))::decimal(22, 3) as installed_mw
from (
    select id_centraltipo, year(start_date)::int as start_year, count(*) as plants,
           sum(net_mw)::decimal(22, 3) as added_mw
    from (${plant_facts})
    where start_date is not null and net_mw is not null
    group by all
)
