with means as (${yearly_means})
select later.*, earlier.vintage as previous_vintage, earlier.mean_mw as previous_mean_mw,
       case when earlier.mean_mw > 0 then later.mean_mw / earlier.mean_mw end as ratio
from means as later
asof left join means as earlier
  on later.escenario = earlier.escenario and later.nombre_barra = earlier.nombre_barra and later.ano = earlier.ano
 and later.vintage > earlier.vintage
