with declared as (
    select dimension, id, count(*) as row_count
    from (select unnest(['company', 'facility', 'configuration', 'fuel_type', 'stock_type']) as dimension,
                 unnest([coordinated_id, facility_id, configuration_id, fuels_type_id, stocks_type_id]) as id
          from declarations_stocks)
    group by all
), registered as (
    select case when dataset = 'coordinated' then 'company'
                when dataset in ('power_stations', 'gas_pipelines', 'gnl_terminals') then 'facility'
                when dataset = 'configurations' then 'configuration'
                when dataset = 'fuels_types' then 'fuel_type'
                when dataset = 'declarations_stocks_types' then 'stock_type' end as dimension, id, count(*) as row_count
    from (select dataset, id from fuel_registry union all select dataset, id from fuel_catalog)
    group by all
)
select *
from (
    select dimension, id, 'unknown' as finding, row_count from declared anti join registered using (dimension, id)
    union all
    select dimension, id, 'unused', row_count from registered anti join declared using (dimension, id)
)
where dimension is not null and id is not null
