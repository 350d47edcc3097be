-- Each configuration with each version of its unit, before ids are narrowed.
select setup.id as configuration_id, unit.id as unit_id, unit.name as unit_name, setup.name as configuration_name
from (from fuel_registry where dataset = 'configurations') as setup
join (from fuel_registry where dataset = 'power_plant') as unit on unit.id is not distinct from setup.power_plant_id
