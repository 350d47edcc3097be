-- One row per plant with the attributes that the capacity reports use.
select id_central, id_centraltipo, id_propietario,
       nullif(lower(trim(max(text) filter (id_concepto = 744), ' ')), '') as status,
       nullif(lower(trim(max(text) filter (id_concepto = 312), ' ')), '') as region,
       upper(trim(max(text) filter (id_concepto = 2897), ' ')) as zone,
       max(number) filter (id_concepto = 844) as gross_mw, max(number) filter (id_concepto = 845) as own_use_pct,
       max(number) filter (id_concepto = 846) as net_mw, max(number) filter (id_concepto = 847) as minimum_mw,
       max(number) filter (id_concepto = 1804) as east, max(number) filter (id_concepto = 1805) as north,
       max(day) filter (id_concepto = 803) as start_date,
       count(text) filter (id_concepto between 844 and 847 and number is null or id_concepto = 803 and day is null)::int
           as unparsed
from (${distinct_plants})
left join (${first_attributes}) using (id_central)
group by all
