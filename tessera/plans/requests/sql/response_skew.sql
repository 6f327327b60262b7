select
    complaint_type,
    avg(response_hours)::double as mean_response_hours,
    median(response_hours)::double as median_response_hours,
    (avg(response_hours) - median(response_hours))::double as skew_gap,
    count(*)::bigint as closed_rows
from fact
where response_hours is not null
group by complaint_type
having count(*) >= 1000
order by skew_gap desc, complaint_type asc nulls last
limit 20
