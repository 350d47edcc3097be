select id, array_to_string(registers, ',') as datasets, name_count,
       case when len(registers) = 1 then 'renamed' when name_count = 1 then 'shared' else 'collision' end as kind
from (
    select id, list_sort(list(distinct dataset)) as registers, count(distinct [name]) as name_count
    from fuel_registry
    where dataset in ('power_stations', 'gas_pipelines', 'gnl_terminals') and id is not null
    group by all
)
where len(registers) > 1 or name_count > 1
