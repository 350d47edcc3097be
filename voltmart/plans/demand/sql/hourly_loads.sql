-- The greatest measure of each hour.
select escenario, vintage, nombre_barra, ano, month, hora, max(medidahoraria2) as mw
from (${usable_rows})
group by all
