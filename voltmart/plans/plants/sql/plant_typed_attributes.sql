select id_central, status, gross_mw, own_use_pct, net_mw, minimum_mw, start_date, unparsed from (${plant_facts})
