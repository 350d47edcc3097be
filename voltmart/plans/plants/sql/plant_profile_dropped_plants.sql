with chain as (${profile_chain})
select id_central, centralnombre, case
    when centralnombre is null then 'null_name'
    when not bool_or(has_installation) then 'no_installation'
    when not bool_or(has_sheet) then 'no_sheet'
    when count(row_pos) = 0 then 'no_values'
    else 'no_listed_concept' end as reason
from chain
anti join (from chain where is_listed) as kept using (centralnombre)
group by id_central, centralnombre
