select borough, median(response_hours)::double as median_response_hours, count(*)::bigint as closed_rows
from fact
where response_hours is not null
group by borough
