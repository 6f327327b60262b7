, months as (
    select date_trunc('month', created_at)::timestamp as month, count(*)::bigint as request_count
    from fact
    group by 1
)
select
    month,
    request_count,
    case when month is not null
        then request_count - lag(request_count) over (order by month asc nulls last)
    end::bigint as mom_change
from months
