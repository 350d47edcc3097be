-- Each plant row with every step toward a listed concept that it can take. Null ids match each other.
select plant.id_central, plant.centralnombre, own.id_instalacion, sheet.id_ftaplicada, entry.row_pos,
       entry.fta_datovalortexto as text, listed.conceptonombre as label,
       own.id_instalaciontipo is not null as has_installation,
       sheet.found is not null as has_sheet, listed.id_concepto is not null as is_listed
from centrales as plant
left join (from instalaciones where id_instalaciontipo = 3) as own
  on own.id_central is not distinct from plant.id_central
left join (select *, true as found from ft_aplicadas) as sheet
       on sheet.id_instalacion is not distinct from own.id_instalacion and sheet.found = (own.id_instalaciontipo = 3)
left join (select *, true as found from ft_aplicada_datos) as entry
       on entry.id_ftaplicada is not distinct from sheet.id_ftaplicada and entry.found = sheet.found
left join (
    select field.id_fte_dato, concept.id_concepto, concept.conceptonombre, true as found
    from (from plant_catalog where dataset = 'ft_estandar_datos') as field
    join (from plant_catalog where dataset = 'datos_tecnicos') as datum
      on datum.id_datotecnico is not distinct from field.id_datotecnico
    join (from plant_catalog where dataset = 'conceptos') as concept on concept.id_concepto = datum.id_concepto
    where concept.id_concepto in (${profile_concepts})
) as listed on listed.id_fte_dato is not distinct from entry.id_fte_dato and listed.found = entry.found
