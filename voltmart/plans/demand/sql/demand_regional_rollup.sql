select escenario, vintage, ano,
       (3 - grouping(reg_num) - grouping(barra_proyeccion) - grouping(nombre_barra))::int as level,
       reg_num, barra_proyeccion, nombre_barra, count(*) as row_count, count(distinct nombre_barra) as buses,
       sum(medidahoraria2) as total, max(medidahoraria2) as max_mw
from (${forecasts})
where isfinite(medidahoraria2)
group by escenario, vintage, ano, rollup (reg_num, barra_proyeccion, nombre_barra)
