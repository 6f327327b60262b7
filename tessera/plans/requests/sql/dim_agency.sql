select agency, min(agency_name) as agency_name, count(*)::bigint as request_rows
from fact
group by agency
