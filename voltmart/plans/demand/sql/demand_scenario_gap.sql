with loads as (${hourly_loads})
select vintage, nombre_barra, ano, count(alto.mw - medio.mw) as paired,
       count(*) filter (alto.mw is null) as only_medio, count(*) filter (medio.mw is null) as only_alto,
       count(*) filter (alto.mw < medio.mw) as inverted, avg(abs(alto.mw - medio.mw)) as mean_abs_gap,
       max(alto.mw - medio.mw) as max_gap
from (from loads where escenario = 'escenario_medio') as medio
full join (from loads where escenario = 'escenario_alto') as alto using (vintage, nombre_barra, ano, month, hora)
group by all
