select * from (${attribute_summaries}) where distinct_values > 1
