with judged as (
    select escenario, vintage, case
        when barra_proyeccion is null or nombre_barra is null or ano is null then 'missing_key'
        when (${month_number} > 0) is not true then 'bad_month'
        when (hora between 1 and 24) is not true then 'bad_hour'
        when (isfinite(medidahoraria2) and medidahoraria2 >= 0) is not true then 'bad_measure'
        when (list_position(['I', 'II', 'III', 'IV', 'V', 'VI', 'VII', 'VIII', 'IX', 'X', 'XI', 'XII'],
                            upper(trim(reg_rom_, ' '))) = reg_num) is not true then 'bad_region'
        when row_number() over (partition by escenario, vintage, barra_proyeccion, nombre_barra, ano, tag_mes, hora,
                                             medidahoraria2, reg_rom_, reg_num, nota) > 1 then 'repeat'
        else 'ok' end as verdict
    from (${forecasts})
)
select escenario, vintage, verdict, count(*) as row_count from judged group by all
