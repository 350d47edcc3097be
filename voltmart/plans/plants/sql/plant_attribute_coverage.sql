select id_centraltipo, id_concepto, count(*) as plants, count(attribute.id_central) as entered,
       count(*) filter (trim(text, ' ') != '') as filled, filled / plants as filled_share
from (select *, unnest([${profile_concepts}])::bigint as id_concepto from (${distinct_plants}))
left join (${first_attributes}) as attribute using (id_central, id_concepto)
group by id_centraltipo, id_concepto
