select 'dim_scvic_empresas' as table_name, count(*) as row_count from (${dim_companies_load})
union all select 'dim_scvic_centrales', count(*) from (${dim_facilities_load})
union all select 'dim_scvic_combustibles', count(*) from (${dim_fuel_types_load})
union all select 'dim_scvic_tipos_stock', count(*) from (${dim_stock_types_load})
union all select 'dim_scvic_unidad_generadora', count(*) from (${dim_generating_units_load})
