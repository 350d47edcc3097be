-- Forecast rows that name a bus, a year, a month and an hour, and have a finite measure.
select *, ${month_number} as month
from (${forecasts})
where nombre_barra is not null and ano is not null and hora between 1 and 24 and isfinite(medidahoraria2) and month > 0
