select id_central, coalesce(units, 0) as cantidad_unidades,
       max(text) filter (id_concepto = 311) as c311,
       max(text) filter (id_concepto = 312) as c312,
       max(text) filter (id_concepto = 313) as c313,
       max(text) filter (id_concepto = 314) as c314,
       max(text) filter (id_concepto = 744) as c744,
       max(text) filter (id_concepto = 783) as c783,
       max(text) filter (id_concepto = 803) as c803,
       max(text) filter (id_concepto = 844) as c844,
       max(text) filter (id_concepto = 845) as c845,
       max(text) filter (id_concepto = 846) as c846,
       max(text) filter (id_concepto = 847) as c847,
       max(text) filter (id_concepto = 848) as c848,
       max(text) filter (id_concepto = 849) as c849,
       max(text) filter (id_concepto = 850) as c850,
       max(text) filter (id_concepto = 851) as c851,
       max(text) filter (id_concepto = 1418) as c1418,
       max(text) filter (id_concepto = 1460) as c1460,
       max(text) filter (id_concepto = 1580) as c1580,
       max(text) filter (id_concepto = 1629) as c1629,
       max(text) filter (id_concepto = 1630) as c1630,
       max(text) filter (id_concepto = 1631) as c1631,
       max(text) filter (id_concepto = 1632) as c1632,
       max(text) filter (id_concepto = 1633) as c1633,
       max(text) filter (id_concepto = 1635) as c1635,
       max(text) filter (id_concepto = 1790) as c1790,
       max(text) filter (id_concepto = 1791) as c1791,
       max(text) filter (id_concepto = 1804) as c1804,
       max(text) filter (id_concepto = 1805) as c1805,
       max(text) filter (id_concepto = 2897) as c2897
from (${distinct_plants})
left join (${true_units}) using (id_central)
left join (${first_attributes}) using (id_central)
group by all
