select complaint_type, count(distinct descriptor)::bigint as descriptor_count, count(*)::bigint as request_rows
from fact
group by complaint_type
