with month_ends as (
    select id_central, month_start::date as month_start,
           first(case when lower(trim(text, ' ')) in ('operativa', 'en pruebas', 'en construcción')
                      then lower(trim(text, ' ')) else 'otro' end order by fecha_registro desc, row_pos desc) as status
    from (${plant_entries})
    join generate_series(date '2020-12-01', date '2024-05-01', interval 1 month) as months (month_start)
      on fecha_registro < month_start + interval 1 month
    where id_concepto = 744
    group by all
), compared as (
    select *, lag(status) over (partition by id_central order by month_start) as previous from month_ends
)
select month_start, status, count(*) as plants, count(*) filter (previous is distinct from status) as arrivals
from compared
where month_start >= date '2021-01-01'
group by all
