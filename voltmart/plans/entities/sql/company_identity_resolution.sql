with recursive names as (
    select distinct id, ${folded_name} as folded from fuel_registry where dataset = 'coordinated' and id is not null
), reached (id, origin) as (
    select id, id from names
    union
    select other.id, origin
    from reached join names using (id) join names as other using (folded)
    where folded != '' and other.id > origin
)
select id, entity_id, count(*) over (partition by entity_id) as entity_size
from (select id, min(origin) as entity_id from reached group by all)
