with loads as (
    select escenario, vintage, barra_proyeccion, ano, nombre_barra, month, hora, max(medidahoraria2) as mw
    from (${usable_rows})
    where barra_proyeccion is not null
    group by all
), joint as (
    select escenario, vintage, barra_proyeccion, ano, month, hora, round(sum(mw), 3) as peak_mw from loads group by all
), own as (
    select escenario, vintage, barra_proyeccion, ano, sum(peak) as bus_peaks_mw
    from (select escenario, vintage, barra_proyeccion, ano, nombre_barra, max(mw) as peak from loads group by all)
    group by all
)
select escenario, vintage, barra_proyeccion, ano, peak_mw, month::int as peak_month, hora::int as peak_hour,
       bus_peaks_mw, case when bus_peaks_mw > 0 then peak_mw / bus_peaks_mw end as coincidence
from joint join own using (escenario, vintage, barra_proyeccion, ano)
qualify row_number() over (partition by escenario, vintage, barra_proyeccion, ano
                           order by peak_mw desc, month, hora) = 1
