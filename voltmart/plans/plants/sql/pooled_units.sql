-- The rows of each plant name after a left join to its units.
select plant.centralnombre, count(*) as cantidad_unidades
from centrales as plant
left join (from instalaciones where id_instalaciontipo = 4) as unit
  on unit.id_central is not distinct from plant.id_central
group by all
