with grouped as (
    select escenario, vintage, nombre_barra, hora, count(*) as n, list_sort(list(medidahoraria2)) as loads
    from (${forecasts})
    where nombre_barra is not null and hora between 1 and 24 and isfinite(medidahoraria2)
    group by all
), centred as (
    select *, (loads[(n + 1) // 2] + loads[n // 2 + 1]) / 2 as median_mw from grouped
), spread as (
    select *, list_sort([abs(mw - median_mw) for mw in loads]) as distances from centred
), scaled as (
    select *, (distances[(n + 1) // 2] + distances[n // 2 + 1]) / 2 as mad_mw from spread
), counted as (
    select escenario, vintage, nombre_barra, hora, n as row_count, median_mw, mad_mw,
           len([mw for mw in loads if median_mw - mw > 10 * mad_mw]) as low_rows,
           len([mw for mw in loads if mw - median_mw > 10 * mad_mw]) as high_rows
    from scaled
)
select * from counted where mad_mw > 0 and low_rows + high_rows > 0
