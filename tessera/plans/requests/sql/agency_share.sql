select agency, count(*)::bigint as request_count, count(*) / sum(count(*)) over () as share
from fact
group by agency
order by request_count desc, agency asc nulls last
limit 15
