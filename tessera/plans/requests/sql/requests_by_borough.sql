select borough, count(*)::bigint as request_count
from fact
group by borough
order by request_count desc, borough asc nulls last
limit 10
