with loads as (${hourly_loads}),
ramps as (
    select later.*, round(later.mw - earlier.mw, 3) as ramp
    from loads as later
    join (select * replace (hora + 1 as hora) from loads) as earlier
      using (escenario, vintage, nombre_barra, ano, month, hora)
)
select escenario, vintage, nombre_barra, ano, count(*) as ramps, max(ramp) as max_ramp, min(ramp) as min_ramp,
       first(month order by ramp desc, month, hora)::int as max_month,
       first(hora order by ramp desc, month, hora)::int as max_hour
from ramps
group by all
