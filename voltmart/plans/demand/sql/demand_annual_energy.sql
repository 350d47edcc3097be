with months as (
    select escenario, vintage, nombre_barra, ano, month, avg(mw) as mean, max(mw) as peak,
           24 * case when month in (4, 6, 9, 11) then 30
                     when month != 2 then 31
                     when ano % 400 = 0 or ano % 4 = 0 and ano % 100 != 0 then 29
                     else 28 end as hours
    from (${hourly_loads})
    group by all
)
select escenario, vintage, nombre_barra, ano, count(*)::int as months, sum(mean * hours) / 1000 as energy_gwh,
       sum(mean * hours) / sum(hours) as mean_mw, max(peak) as peak_mw,
       case when max(peak) > 0 then sum(mean * hours) / sum(hours) / max(peak) end as load_factor
from months
group by all
