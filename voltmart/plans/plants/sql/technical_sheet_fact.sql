select distinct row_pos, id_ftaplicada, id_instalacion, id_central, id_instalaciontipo, id_concepto, conceptonombre,
       fta_datovalortexto
from ft_aplicada_datos
join ft_aplicadas using (id_ftaplicada)
join instalaciones using (id_instalacion)
join (${concept_fields}) using (id_fte_dato)
join (select id_concepto, conceptonombre from plant_catalog where dataset = 'conceptos') using (id_concepto)
