with loads as (${hourly_loads}),
missing as (
    select escenario, vintage, nombre_barra, ano, month, unnest(range(1, 25)) as hora
    from (select distinct escenario, vintage, nombre_barra, ano, month from loads)
    except
    select * exclude (mw) from loads
), around as (
    select missing.*, loads.mw, (missing.hora - loads.hora + 24) % 24 as back,
           (loads.hora - missing.hora + 24) % 24 as ahead
    from missing
    join loads using (escenario, vintage, nombre_barra, ano, month)
)
select escenario, vintage, nombre_barra, ano, month::int as month, hora,
       arg_min(mw, back) + (arg_min(mw, ahead) - arg_min(mw, back)) * min(back) / (min(back) + min(ahead))
           as estimated_mw,
       (min(back) + min(ahead) - 1)::int as gap_hours
from around
group by all
