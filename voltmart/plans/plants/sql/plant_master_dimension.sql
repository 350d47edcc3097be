select plant.id_central, min(centralnombre) as centralnombre, min(centralnemotecnico) as centralnemotecnico,
       min(control.empresanombre) as empresanombre, min(owner.empresanombre) as propietario,
       min(business.gruponombre) as gruponombre, min(town.comunanombre) as comunanombre,
       min(kind.centraltiponombre) as centraltiponombre
from centrales as plant
left join empresas as control on control.id_empresa = plant.id_centrocontrol
left join empresas as owner on owner.id_empresa = plant.id_propietario
left join plant_catalog as business on business.dataset = 'grupos' and business.id_grupo = plant.id_coordinado
left join plant_catalog as town on town.dataset = 'comunas' and town.id_comuna = plant.id_comuna
left join plant_catalog as kind on kind.dataset = 'centrales_tipos' and kind.id_centraltipo = plant.id_centraltipo
where plant.id_central is not null
group by all
