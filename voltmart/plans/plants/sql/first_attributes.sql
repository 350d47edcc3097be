-- Each plant's first value of each concept, as text, number and day.
select id_central, id_concepto, text, ${text_as_number} as number,
       case when regexp_full_match(trim(text, ' '), '\d\d(-\d\d-|/\d\d/)(18|19|20|21)\d\d|(18|19|20|21)\d\d-\d\d-\d\d')
            then try_strptime(trim(text, ' '), ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::date end as day
from (${plant_entries})
qualify row_number() over (partition by id_central, id_concepto order by id_instalacion, id_ftaplicada, row_pos) = 1
