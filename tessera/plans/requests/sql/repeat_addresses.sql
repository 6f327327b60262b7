select incident_address, borough, count(*)::bigint as request_count
from fact
where incident_address is not null
group by incident_address, borough
order by request_count desc, incident_address asc nulls last, borough asc nulls last
limit 20
