-- The concepts that each standard field leads to.
select distinct field.id_fte_dato, datum.id_concepto
from plant_catalog as field
join plant_catalog as datum on datum.dataset = 'datos_tecnicos' and datum.id_datotecnico = field.id_datotecnico
where field.dataset = 'ft_estandar_datos' and datum.id_concepto is not null
