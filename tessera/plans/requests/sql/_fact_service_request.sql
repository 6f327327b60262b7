parsed as (
    select
        *,
        try_cast(created_date as timestamp) as created_ts,
        try_cast(closed_date as timestamp) as closed_ts
    from service_requests
),
fact as (
    select
        unique_key,
        created_ts as created_at,
        closed_ts as closed_at,
        agency,
        agency_name,
        complaint_type,
        descriptor,
        status,
        upper(regexp_replace(borough, '^\p{Zs}+|\p{Zs}+$', '', 'g')) as borough,
        incident_zip,
        incident_address,
        open_data_channel_type,
        case
            when created_ts is not null and closed_ts is not null and closed_ts >= created_ts
                then date_diff('hour', date_trunc('hour', created_ts), date_trunc('hour', closed_ts))
        end::bigint as response_hours,
        status = 'Closed' as is_closed
    from parsed
),
populations(borough, population_2020) as (
    values ('BRONX', 1472654), ('BROOKLYN', 2736074), ('MANHATTAN', 1694251),
           ('QUEENS', 2405464), ('STATEN ISLAND', 495747)
)
