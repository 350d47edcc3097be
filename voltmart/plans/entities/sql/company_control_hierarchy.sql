with recursive parents as (
    select id, first(id_centrocontrol order by plants desc, id_centrocontrol) as parent_id
    from (${plant_companies})
    left join (
        select id_propietario as id, id_centrocontrol, count(distinct id_central) as plants
        from centrales
        where id_central is not null and id_propietario != id_centrocontrol
        group by all
    ) using (id)
    group by all
), rooted (id, root_id, depth) as (
    select id, id, 0 from parents where parent_id is null
    union all
    select parents.id, root_id, depth + 1 from rooted join parents on parent_id = rooted.id
)
select id as id_empresa, parent_id, root_id, depth from parents left join rooted using (id)
