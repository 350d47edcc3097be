-- The distinct ids and names of the three plain dimensions, before ids are narrowed.
select 'dim_scvic_empresas' as table_name, id, name from fuel_registry
where dataset = 'coordinated' and register_status = 'A'
union
select 'dim_scvic_centrales', id, name from fuel_registry
where dataset in ('power_stations', 'gas_pipelines', 'gnl_terminals')
union
select 'dim_scvic_combustibles', id, name from fuel_catalog where dataset = 'fuels_types'
