select try_cast(id as int) as id_tipo_combustible, name as nombre_tipo_combustible
from (${member_candidates})
where table_name = 'dim_scvic_combustibles' and id_tipo_combustible is not null
