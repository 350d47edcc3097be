select id_central, count(distinct id_instalacion) as units from instalaciones where id_instalaciontipo = 4 group by all
