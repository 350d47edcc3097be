select escenario, vintage, nombre_barra, ano, count(*) as slots,
       avg(mw) filter (month = 1) as enero, avg(mw) filter (month = 2) as febrero,
       avg(mw) filter (month = 3) as marzo, avg(mw) filter (month = 4) as abril,
       avg(mw) filter (month = 5) as mayo, avg(mw) filter (month = 6) as junio,
       avg(mw) filter (month = 7) as julio, avg(mw) filter (month = 8) as agosto,
       avg(mw) filter (month = 9) as septiembre, avg(mw) filter (month = 10) as octubre,
       avg(mw) filter (month = 11) as noviembre, avg(mw) filter (month = 12) as diciembre
from (${hourly_loads})
group by all
