with present as (
    select escenario, vintage, nombre_barra, ano, (month - 1) * 24 + hora as slot from (${hourly_loads})
), fenced as (
    select * from present union select escenario, vintage, nombre_barra, ano, 289 from present
), stepped as (
    select *, lag(slot, 1, 0) over (partition by escenario, vintage, nombre_barra, ano order by slot) as previous
    from fenced
)
select escenario, vintage, nombre_barra, ano, (previous + 1)::int as first_slot, (slot - 1)::int as last_slot,
       (slot - previous - 1)::int as missing_slots
from stepped
where slot > previous + 1
