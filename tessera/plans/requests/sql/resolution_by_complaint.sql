select
    complaint_type,
    avg(case when status = 'Closed' then 1.0 else 0.0 end)::double as closed_rate,
    count(*)::bigint as request_count
from fact
group by complaint_type
having count(*) >= 1000
order by closed_rate desc, complaint_type asc nulls last
limit 20
