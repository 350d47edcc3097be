with source_rows (table_name) as (
    select 'demanda_medio' from demanda_medio
    union all select 'demanda_alto' from demanda_alto
    union all select 'centrales' from centrales
    union all select 'empresas' from empresas
    union all select 'instalaciones' from instalaciones
    union all select 'ft_aplicadas' from ft_aplicadas
    union all select 'ft_aplicada_datos' from ft_aplicada_datos
    union all select 'declarations_stocks' from declarations_stocks
    union all select dataset from plant_catalog
    union all select dataset from fuel_registry
    union all select dataset from fuel_catalog
)
select table_name, 'dw_dev_raw' as database, found is not null as status,
       case when found is null then 'Failed: bucket empty' end as error, coalesce(found, 0) as row_count, 'dev' as stage
from unnest([
    'demanda_medio', 'demanda_alto', 'centrales', 'empresas', 'instalaciones', 'ft_aplicadas', 'ft_aplicada_datos',
    'declarations_stocks', 'grupos', 'comunas', 'centrales_tipos', 'ft_estandar_datos', 'datos_tecnicos', 'conceptos',
    'coordinated', 'power_stations', 'gas_pipelines', 'gnl_terminals', 'power_plant', 'configurations', 'fuels_types',
    'declarations_groups', 'titles_stocks_reports', 'declarations_stocks_types', 'supplies_fuels_groups'
]) as expected (table_name)
left join (select table_name, count(*) as found from source_rows group by all) using (table_name)
