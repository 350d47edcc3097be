with figures as (
    select * from declarations_stocks
    where facility_id is not null and fuels_type_id is not null and stocks_type_id is not null
      and stock_date is not null
    qualify row_number() over (partition by facility_id, fuels_type_id, stocks_type_id, stock_date
                               order by declared_at desc nulls last, id desc nulls last, quantity desc nulls last) = 1
), levels as (
    select facility_id, fuels_type_id, stocks_type_id, stock_date, quantity from figures where quantity >= 0
), months as (
    select later.facility_id, later.fuels_type_id, later.stocks_type_id,
           date_trunc('month', later.stock_date)::date as month_start, count(*) as figures,
           sum(if(later.quantity < earlier.quantity, earlier.quantity - later.quantity, 0))::decimal(24, 3) as drawn,
           sum(if(later.quantity > earlier.quantity, later.quantity - earlier.quantity, 0))::decimal(24, 3) as refilled,
           last(later.quantity order by later.stock_date) as closing,
           sum(later.stock_date - earlier.stock_date) as days
    from levels as later
    asof left join levels as earlier
      on later.facility_id = earlier.facility_id and later.fuels_type_id = earlier.fuels_type_id
     and later.stocks_type_id = earlier.stocks_type_id and later.stock_date > earlier.stock_date
    group by all
)
select * exclude (days), case when drawn > 0 then closing::double / (drawn::double / days) end as days_of_cover
from months
