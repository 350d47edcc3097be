with places as (
    select nombre_barra, vintage, barra_proyeccion, reg_num
    from (${forecasts})
    where nombre_barra is not null and barra_proyeccion is not null and reg_num between 1 and 12
    group by nombre_barra, vintage, barra_proyeccion, reg_num
    qualify row_number() over (partition by nombre_barra, vintage order by count(*) desc, barra_proyeccion, reg_num) = 1
), runs as (
    select *, row_number() over (partition by nombre_barra order by vintage)
              - row_number() over (partition by nombre_barra, barra_proyeccion, reg_num order by vintage) as run
    from places
)
select nombre_barra, (row_number() over (partition by nombre_barra order by min(vintage)))::int as version,
       barra_proyeccion, reg_num, min(vintage) as first_vintage, max(vintage) as last_vintage,
       max(vintage) = max(max(vintage)) over (partition by nombre_barra) as is_current
from runs
group by nombre_barra, barra_proyeccion, reg_num, run
