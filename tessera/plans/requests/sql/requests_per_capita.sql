select
    f.borough,
    count(*)::bigint as request_count,
    p.population_2020::int as population_2020,
    count(*) * 1000.0 / p.population_2020 as requests_per_1k
from fact as f
join populations as p on f.borough = p.borough
group by f.borough, p.population_2020
