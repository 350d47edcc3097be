-- Per plant and concept: its entries and values, and the first and the latest of them.
select id_central, id_concepto, count(distinct row_pos) as entries, count(distinct [text]) as distinct_values,
       first(text order by id_instalacion, id_ftaplicada, row_pos) as first_value,
       first(text order by fecha_registro desc nulls last, row_pos desc) as latest_value
from (${plant_entries})
group by all
