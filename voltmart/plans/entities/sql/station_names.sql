select distinct id, nullif(${folded_name}, '') as folded from fuel_registry where dataset = 'power_stations'
