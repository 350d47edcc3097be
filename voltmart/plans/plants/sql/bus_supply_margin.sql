with attributes as (${first_attributes}),
points as (
    select distinct id_central, trim(piece, ' ') as nombre_barra
    from (select id_central, unnest(string_split(text, ';')) as piece from attributes where id_concepto = 783)
    where nombre_barra != ''
), shares as (
    select nombre_barra, number::double / count(*) over (partition by id_central) as share
    from points join attributes using (id_central)
    where id_concepto = 846 and number is not null
), peaks as (
    select escenario, nombre_barra, ano, max(medidahoraria2) as peak_mw
    from (${voltmart.plans.demand/forecasts})
    where vintage = 2023 and nombre_barra is not null and ano is not null and isfinite(medidahoraria2)
    group by all
)
select escenario, nombre_barra, ano, peak_mw, count(share) as plants, coalesce(sum(share), 0) as capacity_mw,
       case when peak_mw > 0 then capacity_mw / peak_mw end as cover
from peaks left join shares using (nombre_barra)
group by escenario, nombre_barra, ano, peak_mw
