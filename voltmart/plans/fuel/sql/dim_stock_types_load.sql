select kind.id as id_declarations_stocks_types, family.name as nombre_grupo,
       kind.titles_stocks_report_id::varchar as id_titles_stocks_report, title.name as nombre_titulo_grupo
from (from fuel_catalog where dataset = 'declarations_stocks_types') as kind
join (from fuel_catalog where dataset = 'declarations_groups') as family
  on family.id is not distinct from kind.declarations_groups_type_id
join (from fuel_catalog where dataset = 'titles_stocks_reports') as title
  on title.id is not distinct from kind.titles_stocks_report_id
