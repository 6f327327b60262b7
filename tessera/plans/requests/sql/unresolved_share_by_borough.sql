select
    borough,
    count(*) filter (where status is not null and status <> 'Closed')::bigint as unresolved_count,
    count(*)::bigint as request_rows,
    (count(*) filter (where status is not null and status <> 'Closed')) / count(*) as unresolved_share
from fact
group by borough
