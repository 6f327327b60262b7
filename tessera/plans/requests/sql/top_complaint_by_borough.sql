, counts as (
    select borough, complaint_type, count(*)::bigint as request_count
    from fact
    group by borough, complaint_type
)
select borough, complaint_type, request_count
from counts
qualify row_number() over (partition by borough order by request_count desc, complaint_type asc) = 1
