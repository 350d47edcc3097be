with recursive links as (
    select id_propietario as a, id_centrocontrol as b from centrales
    union
    select id_centrocontrol, id_propietario from centrales
), reached (id, origin) as (
    select id, id from (${plant_companies})
    union
    select b, origin from reached join links on a = id where b > origin
)
select id as id_empresa, cluster_id, count(*) over (partition by cluster_id) as cluster_size
from (select id, min(origin) as cluster_id from reached group by all)
