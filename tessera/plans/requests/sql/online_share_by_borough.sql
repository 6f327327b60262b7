select
    borough,
    count(*)::bigint as request_count,
    avg(case when open_data_channel_type = 'ONLINE' then 1.0 else 0.0 end)::double as online_share
from fact
group by borough
