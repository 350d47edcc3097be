with lines as (
    select escenario, vintage, nombre_barra, count(*)::int as points, regr_slope(mean_mw, ano) as slope,
           regr_intercept(mean_mw, ano) as intercept, max(ano) as last_year
    from (${yearly_means})
    group by all
    having count(*) >= 3
)
select escenario, vintage, nombre_barra, ano, points, slope, intercept + slope * ano as predicted_mw
from (select *, unnest(range(last_year + 1, last_year + 6)) as ano from lines)
