select barra_proyeccion as nombre_barra_proyeccion, nombre_barra, ano as year, tag_mes as nombre_mes, hora,
       medidahoraria2 as medida_horaria, reg_rom_ as registro_romano, reg_num as registro_numerico, escenario, nota,
       ano::varchar as anio, '2023' as "yearParticion", 2024::bigint as fecha_carga
from (${forecasts})
where vintage = 2023
