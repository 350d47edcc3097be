with stock_types as (
    select kind.id, min(family.name) as nombre_grupo, min(title.name) as nombre_titulo_grupo
    from fuel_catalog as kind
    join fuel_catalog as family on family.dataset = 'declarations_groups'
      and family.id = kind.declarations_groups_type_id
    join fuel_catalog as title on title.dataset = 'titles_stocks_reports' and title.id = kind.titles_stocks_report_id
    where kind.dataset = 'declarations_stocks_types'
    group by all
)
select fact.id, stock_date, quantity,
       (select min(name) from fuel_registry as company
        where dataset = 'coordinated' and register_status = 'A' and company.id = coordinated_id) as nombre_empresa,
       (select min(name) from fuel_registry as facility
        where dataset in ('power_stations', 'gas_pipelines', 'gnl_terminals')
          and facility.id = facility_id) as nombre_central,
       (select min(name) from fuel_catalog as fuel
        where dataset = 'fuels_types' and fuel.id = fuels_type_id) as nombre_tipo_combustible,
       nombre_grupo, nombre_titulo_grupo,
       (select min(unit.name)
        from fuel_registry as setup join fuel_registry as unit
          on unit.dataset = 'power_plant' and unit.id = setup.power_plant_id
        where setup.dataset = 'configurations' and setup.id = configuration_id) as nombre_unidad_generadora
from (select distinct * from declarations_stocks) as fact
left join stock_types on stock_types.id = stocks_type_id
