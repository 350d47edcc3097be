with versions as (
    select * from fuel_registry
    where dataset = 'coordinated' and updated_at is not null
    qualify row_number() over (partition by id, updated_at order by row_pos desc) = 1
)
select declaration.id, coordinated_id, declared_at, name as nombre_empresa, register_status, updated_at as valid_from,
       register_status is not distinct from 'A' as was_active
from declarations_stocks as declaration
asof left join versions on versions.id = coordinated_id and declared_at >= updated_at
