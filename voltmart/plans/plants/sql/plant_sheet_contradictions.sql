with judged as (
    select *, net_mw > gross_mw as net_above_gross, minimum_mw > gross_mw as minimum_above_gross,
           own_use_pct >= 100 as own_use_takes_all,
           100 * net_mw not between gross_mw::decimal(24, 3) * (95 - own_use_pct)
                                and gross_mw::decimal(24, 3) * (105 - own_use_pct) as net_not_gross_less_own_use,
           status = 'operativa' and start_date > date '2024-06-01' as operating_before_start,
           status = 'en construcción' and start_date <= date '2024-06-01' as unbuilt_after_start
    from (${plant_typed_attributes})
)
select id_central, rule, status, gross_mw, own_use_pct, net_mw, minimum_mw, start_date
from judged
unpivot (is_broken for rule in (net_above_gross, minimum_above_gross, own_use_takes_all, net_not_gross_less_own_use,
                                operating_before_start, unbuilt_after_start))
where is_broken
