select agency, borough, median(response_hours)::double as median_response_hours, count(*)::bigint as closed_rows
from fact
where response_hours is not null
group by agency, borough
having count(*) >= 500
order by median_response_hours desc, agency asc nulls last, borough asc nulls last
limit 20
