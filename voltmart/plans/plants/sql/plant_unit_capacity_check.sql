with powers as (
    select id_instalacion, ${text_as_number} as mw
    from (
        select id_instalacion, first(fta_datovalortexto order by id_ftaplicada, row_pos) as text
        from ft_aplicadas join ft_aplicada_datos using (id_ftaplicada) join (${concept_fields}) using (id_fte_dato)
        where id_concepto = 844
        group by all
    )
), summed as (
    select id_central, count(*) as units, count(mw) as rated_units, sum(mw)::decimal(22, 3) as units_mw
    from (select distinct id_central, id_instalacion from instalaciones where id_instalaciontipo = 4)
    left join powers using (id_instalacion)
    where id_central is not null and id_instalacion is not null
    group by all
)
select summed.*, number as plant_mw, case
    when number is null or rated_units < units then 'incomplete'
    when abs(units_mw - number) <= 0.05 * number then 'match'
    else 'mismatch' end as verdict
from summed
left join (from (${first_attributes}) where id_concepto = 844) using (id_central)
