select try_cast(id as int) as id_empresa, name as nombre_empresa
from (${member_candidates})
where table_name = 'dim_scvic_empresas' and id_empresa is not null
