with candidates as (
    select table_name, id is null as has_null, try_cast(id as int) is null as unusable from (${member_candidates})
    union all
    select 'dim_scvic_unidad_generadora', configuration_id is null or unit_id is null,
           try_cast(configuration_id as int) is null or try_cast(unit_id as int) is null
    from (${unit_candidates})
)
select table_name, count(has_null) as candidate_rows, count(*) filter (has_null) as null_id_rows,
       count(*) filter (unusable and not has_null) as overflow_rows, count(*) filter (unusable) = 0 as published
from unnest(['dim_scvic_empresas', 'dim_scvic_centrales', 'dim_scvic_combustibles', 'dim_scvic_unidad_generadora'])
  as dimensions (table_name)
left join candidates using (table_name)
group by all
