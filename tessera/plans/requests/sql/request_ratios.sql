, per as (
    select borough, agency, count(*)::bigint as request_count
    from fact
    group by borough, agency
)
select
    per.borough,
    per.agency,
    per.request_count,
    per.request_count / sum(per.request_count) over () as agency_share,
    sum(per.request_count) over (partition by per.borough) * 1000.0 / p.population_2020 as requests_per_1k_residents
from per
left join populations as p on per.borough = p.borough
