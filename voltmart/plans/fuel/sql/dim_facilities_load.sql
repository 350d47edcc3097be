select try_cast(id as int) as id_central, name as nombre_central
from (${member_candidates})
where table_name = 'dim_scvic_centrales' and id_central is not null
