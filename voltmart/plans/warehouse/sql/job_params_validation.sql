with decoded as (
    select *, split_part(config_key, '_', 1) as job, string_split(database, '_')[2] as stage,
           case when json_type(try_cast(params as json)) = 'OBJECT' then params end as settings,
           case job
               when 'demanda' then
                   ['ruta_origen_medio', 'ruta_origen_alto', 'ruta_destino', 'table', 'write_mode',
                    'database_analytics']
               when 'centrales' then
                   ['ruta_destino', 'table', 'write_mode', 'database']
                   || ['S3_origin_' || source for source in [
                       'comunas', 'Datos_Tecnicos', 'FT_Aplicada_Datos', 'FT_Aplicadas', 'FT_Estandar_Datos',
                       'Centrales', 'Centrales_Tipos', 'Conceptos', 'Empresas', 'Grupos', 'Instalaciones']]
               when 'combustible' then
                   ['S3_origin_' || source for source in [
                       'coordinated', 'power_stations', 'gas_pipelines', 'gnl_terminals', 'power_plant',
                       'configurations', 'fuels_types', 'declarations_groups', 'titles_stocks_reports',
                       'declarations_stocks_types', 'declarations_stocks', 'supplies_fuels_groups']]
                   || flatten([['S3_dest_dim_' || name, 'S3_dest_dim_' || name || '_staging'] for name in [
                       'empresas_combustibles', 'centrales_combustibles', 'tipos_combustibles', 'tipos_stock',
                       'Unidad_Generadora']])
           end as required
    from job_params
), counted as (
    select *, settings ->> 'table' as table_name, settings ->> 'write_mode' as write_mode,
           case when settings is not null then len([key for key in required if (settings ->> key) is null])::int end
               as missing_keys
    from decoded
)
select config_key, job, table_name, write_mode, stage, missing_keys, case
    when required is null then 'unknown_job'
    when settings is null then 'bad_json'
    when missing_keys > 0 then 'missing_key'
    when job != 'combustible' and write_mode not in ('append', 'overwrite', 'overwrite_partitions')
        then 'bad_write_mode'
    when job = 'combustible' and (stage is null or database_staging is null) then 'bad_database'
    else 'ok' end as verdict
from counted
