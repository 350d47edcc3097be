select distinct id_central, nullif(${folded_name}, '') as folded from (select *, centralnombre as name from centrales)
