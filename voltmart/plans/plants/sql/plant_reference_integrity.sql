with children (link, parent, key) as (
    select 'centrales.id_centrocontrol', 'empresas', id_centrocontrol from centrales
    union all select 'centrales.id_propietario', 'empresas', id_propietario from centrales
    union all select 'centrales.id_coordinado', 'grupos', id_coordinado from centrales
    union all select 'centrales.id_comuna', 'comunas', id_comuna from centrales
    union all select 'centrales.id_centraltipo', 'centrales_tipos', id_centraltipo from centrales
    union all select 'instalaciones.id_central', 'centrales', id_central from instalaciones
    union all select 'ft_aplicadas.id_instalacion', 'instalaciones', id_instalacion from ft_aplicadas
    union all select 'ft_aplicada_datos.id_ftaplicada', 'ft_aplicadas', id_ftaplicada from ft_aplicada_datos
    union all select 'ft_aplicada_datos.id_fte_dato', 'ft_estandar_datos', id_fte_dato from ft_aplicada_datos
    union all select 'ft_estandar_datos.id_datotecnico', 'datos_tecnicos', id_datotecnico
              from plant_catalog where dataset = 'ft_estandar_datos'
    union all select 'datos_tecnicos.id_concepto', 'conceptos', id_concepto
              from plant_catalog where dataset = 'datos_tecnicos'
), parents (parent, key) as (
    select 'empresas', id_empresa from empresas
    union all select 'centrales', id_central from centrales
    union all select 'instalaciones', id_instalacion from instalaciones
    union all select 'ft_aplicadas', id_ftaplicada from ft_aplicadas
    union all select dataset, case dataset
        when 'grupos' then id_grupo when 'comunas' then id_comuna when 'centrales_tipos' then id_centraltipo
        when 'ft_estandar_datos' then id_fte_dato when 'datos_tecnicos' then id_datotecnico
        when 'conceptos' then id_concepto end from plant_catalog
)
select link, count(*) as child_rows, count(*) filter (child.key is null) as null_rows,
       count(child.key) filter (matches is null) as orphan_rows,
       count(child.key) filter (matches > 1) as multiplied_rows,
       coalesce(sum(matches), 0)::bigint as joined_rows
from children as child
left join (select *, count(*) as matches from parents group by all) as counted
       on counted.parent = child.parent and counted.key is not distinct from child.key
group by all
