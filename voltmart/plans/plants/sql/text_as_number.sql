case when regexp_full_match(trim(text, ' '), '[0-9]{1,9}([.,][0-9]{1,3})?')
     then replace(trim(text, ' '), ',', '.')::decimal(12, 3) end
