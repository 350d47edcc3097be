with usable as materialized (
    select job_params.* from job_params join (${job_params_validation}) using (config_key) where verdict = 'ok'
)
select params ->> 'database_analytics' as database, params ->> 'table' as table_name,
       (select count(*) from (${voltmart.plans.demand/demand_fact_load})) as row_count, 13 as column_count
from usable
where config_key = 'demanda_prod'
  and 2023 in (select vintage from demanda_medio intersect select vintage from demanda_alto)
union all
select params ->> 'database', params ->> 'table',
       (select count(*) from (${voltmart.plans.plants/plant_profile_load})), 39
from usable
where config_key = 'centrales_prod'
union all
select unnest([database, database_staging]), table_name, row_count,
       case when table_name in ('dim_scvic_tipos_stock', 'dim_scvic_unidad_generadora') then 4 else 2 end
from usable join (${voltmart.plans.fuel/dimension_sizes}) on config_key = 'combustible_prod'
