select id_central, min(id_centraltipo) as id_centraltipo, min(id_propietario) as id_propietario
from centrales
where id_central is not null
group by all
