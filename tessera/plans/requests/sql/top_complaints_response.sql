, top_types as (
    select complaint_type
    from fact
    group by complaint_type
    order by count(*) desc, complaint_type asc nulls last
    limit 5
)
select borough, median(response_hours)::double as median_response_hours, count(*)::bigint as closed_rows
from fact
where response_hours is not null and complaint_type in (select complaint_type from top_types)
group by borough
