-- Both scenarios in one table.
select *, 'escenario_medio' as escenario from demanda_medio
union all by name
select *, 'escenario_alto' as escenario from demanda_alto
