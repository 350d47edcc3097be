-- The entries on each plant's own sheets.
select distinct id_central, id_concepto, id_instalacion, id_ftaplicada, row_pos, fecha_registro,
       fta_datovalortexto as text
from instalaciones
join ft_aplicadas using (id_instalacion)
join ft_aplicada_datos using (id_ftaplicada)
join (${concept_fields}) using (id_fte_dato)
where id_instalaciontipo = 3 and id_central is not null
