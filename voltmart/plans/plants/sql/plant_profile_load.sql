with firsts as (
    select centralnombre, label, text
    from (${profile_chain})
    where is_listed
    qualify row_number() over (partition by centralnombre, label
                               order by id_central nulls last, id_instalacion nulls last, id_ftaplicada nulls last,
                                        row_pos) = 1
), wide as (
    pivot firsts on label in (${profile_labels}) using max(text) group by centralnombre
)
select plant.id_central, centralnombre, control.empresanombre, owner.empresanombre as propietario, business.gruponombre,
       town.comunanombre, kind.centraltiponombre, centralnemotecnico, centraldescripcion,
       "Estado (operativa/en pruebas/en construcción)", cantidad_unidades,
       wide.* exclude (centralnombre, "Estado (operativa/en pruebas/en construcción)")
from centrales as plant
join wide using (centralnombre)
join (${pooled_units}) using (centralnombre)
left join empresas as control on control.id_empresa is not distinct from plant.id_centrocontrol
left join empresas as owner on owner.id_empresa is not distinct from plant.id_propietario
left join (from plant_catalog where dataset = 'grupos') as business
  on business.id_grupo is not distinct from plant.id_coordinado
left join (from plant_catalog where dataset = 'comunas') as town on town.id_comuna is not distinct from plant.id_comuna
left join (from plant_catalog where dataset = 'centrales_tipos') as kind
       on kind.id_centraltipo is not distinct from plant.id_centraltipo
