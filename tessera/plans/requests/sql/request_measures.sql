select
    borough,
    count(*)::bigint as request_volume,
    median(response_hours)::double as median_response_hours,
    avg(response_hours)::double as mean_response_hours,
    avg(case when status = 'Closed' then 1.0 else 0.0 end)::double as resolution_rate,
    avg(case when open_data_channel_type = 'ONLINE' then 1.0 else 0.0 end)::double as online_share
from fact
group by borough
