select *
from (
    select id_central, centralnombre, coalesce(units, 0) as true_units, cantidad_unidades as profile_units,
           count(*) over (partition by centralnombre) - 1 as namesakes
    from (select distinct id_central, centralnombre from centrales where id_central is not null)
    join (${pooled_units}) using (centralnombre)
    left join (${true_units}) using (id_central)
)
where true_units != profile_units
