, labelled as (
    select
        case
            when complaint_type like 'Noise%' then 'Noise'
            when upper(complaint_type) like '%HEAT%' then 'Heat/Hot Water'
        end as category,
        response_hours
    from fact
    where response_hours is not null
)
select category, median(response_hours)::double as median_response_hours, count(*)::bigint as closed_rows
from labelled
where category is not null
group by category
