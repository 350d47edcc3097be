with numbered as (
    select *,
           row_number() over (partition by id, coordinated_id, facility_id, configuration_id, fuels_type_id,
                                           stocks_type_id, stock_date, quantity, declared_at, received_at) as copy
    from declarations_stocks
    where coordinated_id is not null and stock_date is not null
), judged as (
    select *,
           row_number() over (partition by coordinated_id, facility_id, fuels_type_id, stocks_type_id, stock_date, copy)
               as attempt,
           facility_id is not null and fuels_type_id is not null and stocks_type_id is not null as has_key
    from numbered
)
select coordinated_id, date_trunc('month', stock_date)::date as month_start,
       count(distinct stock_date)::int as days_reported, count(*) filter (copy = 1) as declarations,
       count(*) filter (copy > 1) as resent_rows, count(*) filter (copy = 1 and attempt > 1 and has_key) as corrections,
       count(*) filter (copy = 1 and received_at > declared_at + interval 72 hours) as late_declarations
from judged
group by all
