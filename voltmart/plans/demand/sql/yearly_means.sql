-- The mean finite measure of each bus and year in each vintage.
select escenario, nombre_barra, ano, vintage, avg(medidahoraria2) as mean_mw
from (${forecasts})
where nombre_barra is not null and ano is not null and isfinite(medidahoraria2)
group by all
