select try_cast(configuration_id as int) as id_configuracion_unidad, try_cast(unit_id as int) as id_unidad_generadora,
       unit_name as nombre_unidad_generadora, configuration_name as nombre_configuracion_unidad
from (${unit_candidates})
where id_configuracion_unidad is not null and id_unidad_generadora is not null
