with figures as (
    select * from declarations_stocks
    where facility_id is not null and fuels_type_id is not null and stocks_type_id is not null
      and stock_date is not null and quantity is not null
    qualify row_number() over (partition by facility_id, fuels_type_id, stocks_type_id, stock_date
                               order by declared_at desc nulls last, id desc nulls last, quantity desc) = 1
), holding as (
    select * from (select *, stock_date + unnest(range(7))::int as balance_date from figures)
    qualify stock_date = max(stock_date) over (partition by facility_id, fuels_type_id, stocks_type_id, balance_date)
)
select fuels_type_id, stocks_type_id, balance_date, sum(quantity)::decimal(24, 3) as quantity, count(*) as facilities,
       count(*) filter (stock_date < balance_date) as carried
from holding
group by all
