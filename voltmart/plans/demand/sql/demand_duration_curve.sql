with grouped as (
    select escenario, vintage, barra_proyeccion, count(*) as row_count,
           list(medidahoraria2 order by medidahoraria2 desc) as loads
    from (${forecasts})
    where barra_proyeccion is not null and isfinite(medidahoraria2)
    group by all
)
select escenario, vintage, barra_proyeccion, pct, row_count,
       loads[greatest(1, ceil(row_count * pct / 100)::bigint)] as load_mw
from (select *, unnest([0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]) as pct from grouped)
