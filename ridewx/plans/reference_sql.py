"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

The statements read three views, ``trips``, ``zones`` and ``weather_docs``,
holding the input tables. They are written independently of the Spark plans
and serve as executable specifications: the test suite runs both and
compares. Jobs whose output includes processing time (``loaded_at``), model
fits or approximate quantiles have no statement here.
"""

# Zone lookup typed with an integer key (null when the text is not an integer).
ZONES_TYPED_CTE = """
zones_typed as (
  select case when regexp_matches(trim(locationid), '^[+-]?[0-9]+$')
              then try_cast(trim(locationid) as integer) end as locationid,
         borough, zone, service_zone
  from zones
)"""

_TRIP_COLS = ("vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
              "ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, "
              "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
              "congestion_surcharge, airport_fee, cbd_congestion_fee")

# The trip fact: trips, pickup zone attributes and six features.
FACT_CTE = ZONES_TYPED_CTE + """,
fact as (
  select t.*, z.borough, z.zone, z.service_zone,
         case when t.trip_distance * 1.609e0 <= 2 then '0-2 km'
              when t.trip_distance * 1.609e0 <= 5 then '2-5 km'
              else '>5 km' end as distance_band,
         (floor(epoch(t.tpep_dropoff_datetime)) - floor(epoch(t.tpep_pickup_datetime))) / 60.0e0
           as duration_minutes,
         case when t.fare_amount > 0 then t.tip_amount / t.fare_amount * 100.0e0 else 0.0e0 end
           as tip_percentage,
         cast(hour(t.tpep_pickup_datetime) as integer) as pickup_hour_of_day,
         (['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'])
           [dayofweek(t.tpep_pickup_datetime) + 1] as pickup_weekday,
         case t.payment_type when 0 then 'Flex Fare trip' when 1 then 'Credit card'
              when 2 then 'Cash' when 3 then 'No charge' when 4 then 'Dispute'
              when 5 then 'Unknown' when 6 then 'Voided trip' else 'Other/Unknown' end
           as payment_label
  from trips t
  left join (select * from zones_typed where locationid is not null) z
    on t.pulocationid = z.locationid
)"""

# Weather rows from landed documents (every column but loaded_at).
WEATHER_CTE = """
weather_doc as (
  select file_name, landed_at,
         case when json_valid(body) then body
              when json_valid(split_part(body, chr(10), 1)) then split_part(body, chr(10), 1)
         end as j
  from weather_docs
),
weather_fields as (
  select file_name, landed_at,
         case when json_type(j, '$.main.temp') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then cast(json_extract(j, '$.main.temp') as double) end as temperature,
         case when json_type(j, '$.main.humidity') in ('UBIGINT', 'BIGINT')
              then try_cast(json_extract(j, '$.main.humidity') as integer) end as humidity,
         case when json_type(j, '$.wind.speed') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then cast(json_extract(j, '$.wind.speed') as double) end as wind_speed,
         case when json_type(j, '$.weather[0].main') = 'VARCHAR'
              then json_extract_string(j, '$.weather[0].main') end as condition,
         case when json_type(j, '$.dt') in ('UBIGINT', 'BIGINT')
              then try_cast(json_extract(j, '$.dt') as bigint) end as dt
  from weather_doc
),
weather as (
  select file_name, landed_at, temperature, humidity, wind_speed, condition,
         to_timestamp(dt) as timestamp,
         case condition when 'Clear' then 'Clair' when 'Clouds' then 'Nuageux'
              when 'Rain' then 'Pluvieux' when 'Drizzle' then 'Pluvieux' else 'Orageux' end
           as weather_category,
         cast(hour(timezone('America/New_York', to_timestamp(dt))) as integer) as observation_hour,
         cast(dayofweek(timezone('America/New_York', to_timestamp(dt))) + 1 as integer) as day_of_week,
         date_trunc('hour', timezone('America/New_York', to_timestamp(dt))) as hour_start
  from weather_fields
)"""

# Hourly dimension: latest observation per local hour, ties to greater values.
DIM_CTE = WEATHER_CTE + """,
dim as (
  select hour_start, temperature, humidity, wind_speed, condition, weather_category, timestamp
  from (
    select *, row_number() over (
             partition by hour_start
             order by timestamp desc, temperature desc nulls last, humidity desc nulls last,
                      wind_speed desc nulls last, condition desc nulls last) as rn
    from weather where timestamp is not null
  ) where rn = 1
)"""

FACT_AND_DIM_CTE = FACT_CTE + "," + DIM_CTE

ONE_WEATHER_CTE = FACT_AND_DIM_CTE + """,
one_weather as (
  select f.*, d.temperature, d.humidity, d.wind_speed, d.condition, d.weather_category
  from fact f left join dim d on date_trunc('hour', f.tpep_pickup_datetime) = d.hour_start
)"""

ENRICHED_CTE = FACT_CTE + "," + WEATHER_CTE + """,
enriched as (
  select f.*, w.temperature, w.humidity, w.wind_speed, w.condition, w.weather_category
  from fact f
  left join (select * from weather where timestamp is not null) w
    on date_trunc('hour', f.tpep_pickup_datetime) = w.hour_start
)"""

TRIP_FACT_SQL = "with " + FACT_CTE + "\nselect * from fact"

ZONE_LOOKUP_SQL = "with " + ZONES_TYPED_CTE + "\nselect * from zones_typed"

TRIP_NULL_PROFILE_SQL = """
select count(*) - count(vendorid) as vendorid,
       count(*) - count(tpep_pickup_datetime) as tpep_pickup_datetime,
       count(*) - count(tpep_dropoff_datetime) as tpep_dropoff_datetime,
       count(*) - count(passenger_count) as passenger_count,
       count(*) - count(trip_distance) as trip_distance,
       count(*) - count(ratecodeid) as ratecodeid,
       count(*) - count(store_and_fwd_flag) as store_and_fwd_flag,
       count(*) - count(pulocationid) as pulocationid,
       count(*) - count(dolocationid) as dolocationid,
       count(*) - count(payment_type) as payment_type,
       count(*) - count(fare_amount) as fare_amount,
       count(*) - count(extra) as extra,
       count(*) - count(mta_tax) as mta_tax,
       count(*) - count(tip_amount) as tip_amount,
       count(*) - count(tolls_amount) as tolls_amount,
       count(*) - count(improvement_surcharge) as improvement_surcharge,
       count(*) - count(total_amount) as total_amount,
       count(*) - count(congestion_surcharge) as congestion_surcharge,
       count(*) - count(airport_fee) as airport_fee,
       count(*) - count(cbd_congestion_fee) as cbd_congestion_fee
from trips"""

TRIP_QUARANTINE_SQL = "with " + ZONES_TYPED_CTE + """
select * from (
  select t.*,
         case when t.tpep_pickup_datetime is null
                   or t.tpep_pickup_datetime < timestamp '2025-11-01 00:00:00'
                   or t.tpep_pickup_datetime >= timestamp '2026-02-01 00:00:00' then 'pickup_outside_period'
              when t.tpep_dropoff_datetime is null or t.tpep_dropoff_datetime < t.tpep_pickup_datetime
                then 'dropoff_before_pickup'
              when t.trip_distance is null or isnan(t.trip_distance) or t.trip_distance < 0 then 'bad_distance'
              when t.pulocationid not in (select locationid from zones_typed where locationid is not null)
                   or t.pulocationid is null then 'unknown_pickup_zone'
         end as reason
  from trips t
) where reason is not null"""

DUPLICATE_TRIP_GROUPS_SQL = f"""
select {_TRIP_COLS}, count(*) as copies
from trips group by all having count(*) > 1"""

PICKUP_ZONE_MISSES_SQL = "with " + ZONES_TYPED_CTE + """
select pulocationid, count(*) as trips from trips
where pulocationid is null
   or pulocationid not in (select locationid from zones_typed where locationid is not null)
group by pulocationid"""

ZONE_LOOKUP_CONFLICTS_SQL = "with " + ZONES_TYPED_CTE.replace("zones_typed as (", "zt as (").replace(
    "borough, zone, service_zone\n  from zones", "borough, zone, service_zone, locationid as raw\n  from zones") + """
select raw as locationid, borough, zone,
       case when locationid is null then 'not_integer' else 'repeated_key' end as problem
from (select *, count(*) over (partition by locationid) as n from zt)
where locationid is null or n > 1"""

TRIP_PREVIEW_SQL = "with " + FACT_CTE + """
select tpep_pickup_datetime, tpep_dropoff_datetime, duration_minutes, distance_band, payment_label
from fact
order by tpep_pickup_datetime nulls first, tpep_dropoff_datetime nulls first,
         duration_minutes nulls first, distance_band nulls first, payment_label nulls first
limit 10"""

TRIP_QUALITY_REPORT_SQL = "with " + ZONES_TYPED_CTE + """,
flags as (
  select t.*, t.pulocationid in (select locationid from zones_typed where locationid is not null) as known
  from trips t
),
dups as (select coalesce(sum(n - 1), 0) as v from (select count(*) as n from trips group by """ + _TRIP_COLS + """))
select * from (
  select 'duplicate_rows' as check_name, (select v from dups)::bigint as violations
  union all select 'null_passenger_count', count(*) filter (where passenger_count is null) from flags
  union all select 'null_trip_distance', count(*) filter (where trip_distance is null) from flags
  union all select 'negative_trip_distance', count(*) filter (where trip_distance < 0) from flags
  union all select 'negative_duration', count(*) filter (where tpep_dropoff_datetime < tpep_pickup_datetime) from flags
  union all select 'non_positive_fare', count(*) filter (where fare_amount is null or fare_amount <= 0) from flags
  union all select 'negative_total', count(*) filter (where total_amount < 0) from flags
  union all select 'unmatched_pickup_zone', count(*) filter (where known is not true) from flags
  union all select 'pickup_outside_period', count(*) filter (
      where tpep_pickup_datetime is null or tpep_pickup_datetime < timestamp '2025-11-01 00:00:00'
         or tpep_pickup_datetime >= timestamp '2026-02-01 00:00:00') from flags
)"""

TRIP_FACT_BY_DAY_SQL = "with " + FACT_CTE + """
select cast(tpep_pickup_datetime as date) as pickup_date, count(*) as rows from fact group by 1"""

WEATHER_DOC_QUARANTINE_SQL = """
with d as (
  select file_name, landed_at, trim(body, ' ' || chr(9) || chr(10) || chr(13)) as t
  from weather_docs
),
o as (
  select file_name, landed_at,
         case when json_valid(t) then (case when json_type(t) = 'OBJECT' then t end) end as jb
  from d
),
f as (
  select file_name, landed_at, jb is not null as one_object,
         json_type(jb, '$.dt') as dt_t, json_type(jb, '$.main.temp') as temp_t,
         json_type(jb, '$.main.humidity') as hum_t, json_type(jb, '$.wind.speed') as wind_t,
         json_type(jb, '$.weather[0].main') as cond_t,
         json_extract(jb, '$.main.temp') as temp_j, json_extract(jb, '$.main.humidity') as hum_j,
         json_extract(jb, '$.wind.speed') as wind_j
  from o
)
select file_name, landed_at, reason from (
  select file_name, landed_at,
         case when not one_object then 'not_json'
              when dt_t is null or dt_t not in ('UBIGINT', 'BIGINT') then 'bad_time'
              when temp_t is null or temp_t not in ('DOUBLE', 'UBIGINT', 'BIGINT')
                or wind_t is null or wind_t not in ('DOUBLE', 'UBIGINT', 'BIGINT')
                or hum_t is null or hum_t not in ('UBIGINT', 'BIGINT') then 'missing_measure'
              when cond_t is null or cond_t <> 'VARCHAR' then 'no_condition'
              when cast(temp_j as double) < -60 or cast(temp_j as double) > 60
                or cast(hum_j as double) < 0 or cast(hum_j as double) > 100
                or cast(wind_j as double) < 0 then 'out_of_range'
         end as reason
  from f
) where reason is not null"""

WEATHER_DUPLICATE_DOCS_SQL = """
select min(file_name) as first_file, max(file_name) as last_file,
       count(distinct file_name) as files, count(*) as copies
from weather_docs group by body having count(*) > 1"""

WEATHER_LATE_DOCS_SQL = "with " + WEATHER_CTE + """
select file_name, timestamp as observed_at, landed_at,
       (epoch_us(landed_at) - epoch_us(timestamp)) / 60e6 as delay_minutes
from weather
where timestamp is not null and (epoch_us(landed_at) - epoch_us(timestamp)) / 60e6 > 60"""

_HOUR_SPINE = """
spine as (
  select timestamp '2025-11-01 00:00:00' + to_hours(i) as hour_start
  from range(0, 2208) r(i)
)"""

WEATHER_HOUR_GAPS_SQL = "with " + DIM_CTE + "," + _HOUR_SPINE + """
select hour_start from spine where hour_start not in (select hour_start from dim)"""

WEATHER_COVERAGE_SQL = "with " + FACT_AND_DIM_CTE + """
select cast(f.tpep_pickup_datetime as date) as pickup_date, count(*) as trips,
       count(d.hour_start) as trips_with_weather, count(d.hour_start) / count(*) as share
from fact f left join dim d on date_trunc('hour', f.tpep_pickup_datetime) = d.hour_start
group by 1"""

DIM_WEATHER_SQL = "with " + DIM_CTE + "\nselect * from dim"

WEATHER_POLLS_PER_HOUR_SQL = "with " + WEATHER_CTE + """
select hour_start, count(*) as observations from weather where timestamp is not null group by 1"""

WEATHER_QUALITY_REPORT_SQL = "with " + WEATHER_CTE + """,
dups as (
  select coalesce(sum(n - 1), 0) as v from (
    select count(*) as n from weather
    group by temperature, humidity, wind_speed, condition, timestamp, weather_category,
             observation_hour, day_of_week)
)
select * from (
  select 'duplicate_rows' as check_name, (select v from dups)::bigint as violations
  union all select 'null_timestamp', count(*) filter (where timestamp is null) from weather
  union all select 'null_temperature', count(*) filter (where temperature is null) from weather
  union all select 'null_humidity', count(*) filter (where humidity is null) from weather
  union all select 'null_wind_speed', count(*) filter (where wind_speed is null) from weather
  union all select 'null_condition', count(*) filter (where condition is null) from weather
  union all select 'temperature_out_of_range', count(*) filter (where temperature < -60 or temperature > 60) from weather
  union all select 'humidity_out_of_range', count(*) filter (where humidity < 0 or humidity > 100) from weather
  union all select 'negative_wind_speed', count(*) filter (where wind_speed < 0) from weather
)"""

WEATHER_NULL_PROFILE_SQL = "with " + WEATHER_CTE + """
select count(*) - count(temperature) as temperature, count(*) - count(humidity) as humidity,
       count(*) - count(wind_speed) as wind_speed, count(*) - count(condition) as condition,
       count(*) - count(timestamp) as timestamp, count(*) - count(weather_category) as weather_category,
       count(*) - count(observation_hour) as observation_hour, count(*) - count(day_of_week) as day_of_week
from weather"""

WEATHER_HOURLY_PROFILE_SQL = "with " + DIM_CTE + """
select cast(hour(hour_start) as integer) as observation_hour, count(*) as observed_hours,
       avg(temperature) as avg_temperature, avg(humidity) as avg_humidity, avg(wind_speed) as avg_wind_speed
from dim group by 1"""

_MART_COLS = "f.*, w.temperature, w.humidity, w.wind_speed, w.condition, w.weather_category"

TRIP_ENRICHED_SQL = "with " + ENRICHED_CTE + "\nselect * from enriched"

TRIP_SUMMARY_PER_HOUR_SQL = "with " + ENRICHED_CTE + """
select date_trunc('hour', tpep_pickup_datetime) as pickup_hour, weather_category, count(*) as total_trips,
       avg(duration_minutes) as avg_trip_duration, avg(tip_percentage) as avg_tip_percentage
from enriched group by 1, 2"""

_HIGH_VALUE_SELECT = """
select passenger_count, count(*) as total_trips, sum(total_amount) as total_spent,
       avg(tip_percentage) as avg_tip_percentage
from {src} where passenger_count is not null group by 1
having count(*) > 10 and sum(total_amount) > 300 and avg(tip_percentage) > 15"""

HIGH_VALUE_CUSTOMERS_SQL = "with " + ENRICHED_CTE + _HIGH_VALUE_SELECT.format(src="enriched")

TRIP_ENRICHED_ONE_WEATHER_SQL = "with " + ONE_WEATHER_CTE + "\nselect * from one_weather"

TRIP_SUMMARY_PER_HOUR_ONE_WEATHER_SQL = "with " + ONE_WEATHER_CTE + """
select date_trunc('hour', tpep_pickup_datetime) as pickup_hour, weather_category, count(*) as total_trips,
       avg(duration_minutes) as avg_trip_duration, avg(tip_percentage) as avg_tip_percentage
from one_weather group by 1, 2"""

HIGH_VALUE_CUSTOMERS_ONE_WEATHER_SQL = "with " + ONE_WEATHER_CTE + _HIGH_VALUE_SELECT.format(src="one_weather")

MARTS_REFRESH_SQL = "with " + ENRICHED_CTE + """,
summary as (select date_trunc('hour', tpep_pickup_datetime), weather_category from enriched group by 1, 2),
hv as (""" + _HIGH_VALUE_SELECT.format(src="enriched") + """)
select 'trip_enriched' as table_name, (select count(*) from enriched) as row_count
union all select 'trip_summary_per_hour', (select count(*) from summary)
union all select 'high_value_customers', (select count(*) from hv)"""

DAILY_TRIP_REFRESH_SQL = MARTS_REFRESH_SQL + """
union all select 'fact_taxi_trips', (select count(*) from fact)"""

DURATION_DISTRIBUTION_SQL = "with " + FACT_CTE + """,
b as (
  select case when duration_minutes is null or duration_minutes < 0 then 'invalid'
              when duration_minutes < 10 then 'short' when duration_minutes < 30 then 'medium'
              else 'long' end as bucket, duration_minutes
  from fact
),
labels as (select unnest(['short', 'medium', 'long', 'invalid']) as bucket)
select l.bucket, count(b.bucket) as trips,
       coalesce(count(b.bucket) / nullif((select count(*) from fact), 0), 0) as share,
       median(b.duration_minutes) as median_minutes
from labels l left join b on l.bucket = b.bucket group by l.bucket"""

TIPS_BY_DISTANCE_SQL = "with " + FACT_CTE + """
select distance_band, count(*) as trips, avg(tip_percentage) as avg_tip_percentage from fact group by 1"""

BUSIEST_HOURS_SQL = "with " + FACT_CTE + """
select pickup_hour_of_day, count(*) as trips,
       cast(row_number() over (order by count(*) desc, pickup_hour_of_day) as integer) as trip_rank
from fact where pickup_hour_of_day is not null group by 1"""

DISTANCE_TIP_CORRELATION_SQL = "with " + FACT_CTE + """
select count(*) as pairs,
       case when count(*) >= 2 and stddev_samp(trip_distance) > 0 and stddev_samp(tip_percentage) > 0
            then corr(trip_distance, tip_percentage) end as r
from fact
where trip_distance is not null and tip_percentage is not null
  and not isnan(trip_distance) and not isnan(tip_percentage)"""

PEAK_TEMPERATURE_SQL = "with " + ONE_WEATHER_CTE + """,
hours as (
  select date_trunc('hour', tpep_pickup_datetime) as pickup_hour, count(*) as trips,
         max(temperature) as temperature
  from one_weather where tpep_pickup_datetime is not null group by 1
),
top as (
  select *, cast(row_number() over (order by trips desc, pickup_hour) as integer) as trip_rank
  from hours order by trips desc, pickup_hour limit 10
)
select pickup_hour, trips, trip_rank, temperature, avg(temperature) over () as mean_peak_temperature
from top"""

WEATHER_DEMAND_IMPACT_SQL = "with " + FACT_AND_DIM_CTE + """,
ht as (select date_trunc('hour', tpep_pickup_datetime) as hour_start, count(*) as n from fact group by 1),
h as (
  select d.*, coalesce(ht.n, 0) as hour_trips,
         case when wind_speed is null then 'unknown' when wind_speed < 5 then 'calm'
              when wind_speed < 10 then 'breezy' else 'windy' end as wind_band
  from dim d left join ht on d.hour_start = ht.hour_start
)
select weather_category, wind_band, count(*) as observed_hours, sum(hour_trips) as trips,
       sum(hour_trips) / count(*) as trips_per_hour, avg(temperature) as avg_temperature,
       avg(humidity) as avg_humidity
from h group by 1, 2"""

BEHAVIOUR_BY_WEATHER_SQL = "with " + ONE_WEATHER_CTE + """
select weather_category, count(*) as trips, avg(duration_minutes) as avg_duration_minutes,
       avg(tip_amount) as avg_tip_amount
from one_weather group by 1"""

HIGH_VALUE_BY_HOUR_SQL = "with " + ONE_WEATHER_CTE + """,
hv as (""" + _HIGH_VALUE_SELECT.format(src="one_weather") + """)
select pickup_hour_of_day, count(*) as trips,
       cast(row_number() over (order by count(*) desc, pickup_hour_of_day nulls last) as integer) as trip_rank
from one_weather where passenger_count in (select passenger_count from hv) group by 1"""

TIPS_BY_WEATHER_SQL = "with " + ONE_WEATHER_CTE + """
select weather_category, count(*) as trips, avg(tip_percentage) as avg_tip_percentage
from one_weather group by 1"""

HOURLY_TRIP_COUNTS_SQL = "with " + _HOUR_SPINE + """,
c as (
  select date_trunc('hour', tpep_pickup_datetime) as hour_start, count(*) as n from trips
  where tpep_pickup_datetime >= timestamp '2025-11-01 00:00:00'
    and tpep_pickup_datetime < timestamp '2026-02-01 00:00:00'
  group by 1
)
select s.hour_start, coalesce(c.n, 0) as trips from spine s left join c on s.hour_start = c.hour_start"""

DAILY_TRIP_SUMMARY_SQL = "with " + FACT_CTE + """
select cast(tpep_pickup_datetime as date) as pickup_date, count(*) as trips, sum(total_amount) as revenue,
       avg(tip_percentage) as avg_tip_percentage, avg(duration_minutes) as avg_duration_minutes
from fact group by 1"""

TOP_PICKUP_ZONES_SQL = """
select pulocationid, count(*) as trips,
       cast(row_number() over (order by count(*) desc, pulocationid nulls last) as integer) as trip_rank
from trips group by 1 order by trips desc, pulocationid nulls last limit 10"""

TIP_RATE_BY_BOROUGH_SQL = "with " + FACT_CTE + """
select borough, count(*) as trips, avg(tip_percentage) as avg_tip_percentage,
       count(*) filter (where payment_type = 1) as card_trips,
       avg(tip_percentage) filter (where payment_type = 1) as avg_card_tip_percentage
from fact group by 1"""

PAYMENT_MIX_SQL = "with " + FACT_CTE + """
select payment_label, count(*) as trips, count(*) / sum(count(*)) over () as share,
       sum(total_amount) as total_amount_sum, avg(tip_percentage) as avg_tip_percentage
from fact group by 1"""

WEEKDAY_DEMAND_SQL = "with " + FACT_CTE + """
select pickup_weekday, count(*) as trips, count(distinct cast(tpep_pickup_datetime as date)) as days,
       count(*) / count(distinct cast(tpep_pickup_datetime as date)) as trips_per_day,
       avg(duration_minutes) as avg_duration_minutes
from fact where tpep_pickup_datetime is not null group by 1"""

ZONE_HOUR_DEMAND_SQL = """
select pulocationid, date_trunc('hour', tpep_pickup_datetime) as pickup_hour, count(*) as trips
from trips group by 1, 2"""

TIPS_BY_HOUR_OF_DAY_SQL = "with " + FACT_CTE + """
select pickup_hour_of_day, count(*) as trips, avg(tip_percentage) as avg_tip_percentage
from fact group by 1"""

DROPOFF_ZONE_MISSES_SQL = "with " + ZONES_TYPED_CTE + """
select dolocationid, count(*) as trips from trips
where dolocationid is null
   or dolocationid not in (select locationid from zones_typed where locationid is not null)
group by dolocationid"""

# For counts of trips, a zone key listed twice gives one row, the smallest by value.
_ALL_ZONES = "select * from zones_typed where locationid is not null"
_ONE_ZONE = _ALL_ZONES + """
      qualify row_number() over (partition by locationid
        order by borough nulls first, zone nulls first, service_zone nulls first) = 1"""

ZONE_PAIR_FLOWS_SQL = "with " + FACT_CTE.replace(_ALL_ZONES, _ONE_ZONE) + """
select pulocationid, dolocationid, max(borough) as pickup_borough, count(*) as trips,
       cast(row_number() over (order by count(*) desc, pulocationid nulls last, dolocationid nulls last)
            as integer) as trip_rank
from fact group by 1, 2
order by trips desc, pulocationid nulls last, dolocationid nulls last limit 20"""

TIPS_BY_BOROUGH_AND_WEATHER_SQL = "with " + ONE_WEATHER_CTE.replace(_ALL_ZONES, _ONE_ZONE) + """
select borough, weather_category, count(*) as trips, avg(tip_percentage) as avg_tip_percentage
from one_weather group by 1, 2"""

AIRPORT_DEMAND_BY_WEATHER_SQL = "with " + ONE_WEATHER_CTE.replace(_ALL_ZONES, _ONE_ZONE) + """
select weather_category, count(*) as trips,
       count(*) filter (where service_zone = 'Airport') as airport_trips,
       count(*) filter (where service_zone = 'Airport') / count(*) as airport_share
from one_weather group by 1"""

TRIPS_BEFORE_PERIOD_BY_MONTH_SQL = """
select cast(date_trunc('month', tpep_pickup_datetime) as date) as pickup_month, count(*) as trips
from trips where tpep_pickup_datetime < timestamp '2025-11-01 00:00:00' group by 1"""

TAXIS_IN_USE_BY_HOUR_SQL = """
with hours as (
  select unnest(generate_series(timestamp '2025-11-01', timestamp '2026-01-31 23:00', interval 1 hour)) as h
),
rides as (
  select tpep_pickup_datetime as a, tpep_dropoff_datetime as b from trips where tpep_dropoff_datetime > tpep_pickup_datetime
),
changes as (
  select h as t, 0 as n from hours union all select greatest(a, timestamp '2025-11-01'), 1 from rides where b > timestamp '2025-11-01'
  union all select b, -1 from rides where b > timestamp '2025-11-01'
),
running as (select t, sum(sum(n)) over (order by t) as n from changes group by t),
peaks as (select date_trunc('hour', t) as h, max(n) as peak from running group by 1),
shares as (
  select h, sum(epoch(least(b, h + interval 1 hour) - greatest(a, h))) / 3600e0 as taxis
  from hours join rides on a < h + interval 1 hour and b > h group by h
)
select h as hour_start, cast(peak as bigint) as peak_trips, coalesce(taxis, 0e0) as avg_trips
from hours join peaks using (h) left join shares using (h)
"""

ZONE_TAXI_BALANCE_SQL = """
with moves as (
  select pulocationid as z, date_trunc('hour', tpep_pickup_datetime) as h, 1 as d, 0 as a from trips
  union all select dolocationid, date_trunc('hour', tpep_dropoff_datetime), 0, 1 from trips
)
select z as zone_id, cast(h as timestamp) as hour_start, cast(sum(d) as bigint) as departures, cast(sum(a) as bigint) as arrivals,
       cast(sum(sum(a) - sum(d)) over (partition by z order by h) as bigint) as balance
from moves group by z, h
"""

ZONE_PAIR_FLOWS_BY_DAY_SQL = """
with daily as (
  select cast(tpep_pickup_datetime as date) as pickup_date, pulocationid, dolocationid, count(*) as trips from trips group by all
)
select d.*, coalesce(b.trips, 0) as trips_day_before
from daily d left join daily b on b.pulocationid = d.pulocationid and b.dolocationid = d.dolocationid and b.pickup_date = d.pickup_date - 1
"""

MART_RECONCILIATION_SQL = "with " + FACT_CTE + "," + WEATHER_CTE + """,
enriched as (
  select f.* from fact f left join (
    select date_trunc('hour', timezone('America/New_York', timestamp)) as h from weather where timestamp is not null) w
  on w.h = date_trunc('hour', f.tpep_pickup_datetime)
),
counted as (
  select cast(tpep_pickup_datetime as date) as d, 1 as stage, total_amount from trips
  union all select cast(tpep_pickup_datetime as date), 2, total_amount from fact
  union all select cast(tpep_pickup_datetime as date), 3, total_amount from enriched
)
select d as pickup_date, count(*) filter (stage = 1) as raw_rows, count(*) filter (stage = 2) as fact_rows,
       count(*) filter (stage = 3) as enriched_rows, sum(total_amount) filter (stage = 1) as raw_revenue,
       sum(total_amount) filter (stage = 2) as fact_revenue, sum(total_amount) filter (stage = 3) as enriched_revenue
from counted group by d
"""

# Trips once each, with the smallest trimmed borough of their zone.
_ONE_BOROUGH = """(select locationid, min(trim(borough)) as borough, null as zone, null as service_zone
  from zones_typed where locationid is not null group by 1)"""
BY_BOROUGH_CTE = ONE_WEATHER_CTE.replace(_ALL_ZONES, _ONE_BOROUGH)

ZONE_DEMAND_BY_BOROUGH_HOUR_SQL = "with " + BY_BOROUGH_CTE + """
select borough, cast(date_trunc('hour', tpep_pickup_datetime) as timestamp) as pickup_hour,
       any_value(weather_category) as weather_category, count(*) as trips
from one_weather group by 1, 2"""

TIP_BY_PAYMENT_AND_WEATHER_SQL = "with " + BY_BOROUGH_CTE + """
select weather_category, distance_band, count(*) as card_trips, avg(tip_percentage) as avg_tip_percentage
from one_weather where payment_type = 1 group by 1, 2"""

DASHBOARD_CUBE_SQL = "with " + BY_BOROUGH_CTE + """,
monthly as (select *, cast(date_trunc('month', tpep_pickup_datetime) as date) as pickup_month from one_weather)
select concat_ws(',', case when grouping(pickup_month) = 0 then 'pickup_month' end, case when grouping(borough) = 0 then 'borough' end,
         case when grouping(weather_category) = 0 then 'weather_category' end,
         case when grouping(payment_label) = 0 then 'payment_label' end) as grouped_by,
       pickup_month, borough, weather_category, payment_label, count(*) as trips, sum(total_amount) as revenue,
       avg(tip_percentage) as avg_tip_percentage, median(duration_minutes) as median_minutes
from monthly group by cube (pickup_month, borough, weather_category, payment_label)"""


_CODES = ["vendorid", "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type"]
_NUMBERS = [c for c in _TRIP_COLS.split(", ") if c not in _CODES and not c.endswith("datetime")]
MONTHLY_DRIFT_CHECK_SQL = """
with monthly as (select *, month(tpep_pickup_datetime) as m from trips
  where tpep_pickup_datetime >= timestamp '2025-11-01' and tpep_pickup_datetime < timestamp '2026-02-01'),
cells as (""" + " union all ".join(
    [f"select m, '{c}' as c, cast({c} as varchar) as code, null::double as x from monthly" for c in _CODES]
    + [f"select m, '{c}', null, cast({c} as double) from monthly" for c in _NUMBERS]) + """),
names as (select unnest(""" + str(_CODES + _NUMBERS) + """) as c),
months as (select * from (values (date '2025-12-01', 12, 11), (date '2026-01-01', 1, 12)) as v(month, now, before)),
nulls as (select c, m, count(*) filter (code is null and x is null) / count(*) as share from cells group by 1, 2),
code_shares as (select c, m, code, count(*) / sum(count(*)) over (partition by c, m) as share from cells where code is not null group by 1, 2, 3),
code_drift as (
  select c, month, case when bool_or(is_now) and bool_or(is_before) then sum(abs(change)) / 2 end as drift from (
    select c, month, code, sum(case when m = now then share else -share end) as change, bool_or(m = now) as is_now, bool_or(m = before) as is_before
    from code_shares join months on m in (now, before) group by 1, 2, 3) group by 1, 2),
values_seen as (select distinct c, x from cells where x is not null),
up_to as (
  select v.c, v.x, month, coalesce(sum(n) filter (m = now) over w, 0) / sum(n) filter (m = now) over everything as a,
         coalesce(sum(n) filter (m = before) over w, 0) / sum(n) filter (m = before) over everything as b
  from values_seen v cross join months
  left join (select c, m, x, count(*) as n from cells where x is not null group by 1, 2, 3) k on k.c = v.c and k.x = v.x and m in (now, before)
  window w as (partition by v.c, month order by v.x), everything as (partition by v.c, month)),
number_drift as (
  select c, month, max(abs(a - b)) as drift from up_to group by 1, 2)
select months.month, names.c as column_name, n.share as null_share, p.share as null_share_before, coalesce(cd.drift, nd.drift) as drift
from names cross join months left join nulls n on n.c = names.c and n.m = now left join nulls p on p.c = names.c and p.m = before
left join code_drift cd on cd.c = names.c and cd.month = months.month left join number_drift nd on nd.c = names.c and nd.month = months.month
"""


# Query name to its reference statement.
REFERENCE_SQL = {
    "trip_fact_build": TRIP_FACT_SQL,
    "trip_null_profile": TRIP_NULL_PROFILE_SQL,
    "zone_lookup_load": ZONE_LOOKUP_SQL,
    "trip_quarantine": TRIP_QUARANTINE_SQL,
    "duplicate_trip_groups": DUPLICATE_TRIP_GROUPS_SQL,
    "pickup_zone_misses": PICKUP_ZONE_MISSES_SQL,
    "zone_lookup_conflicts": ZONE_LOOKUP_CONFLICTS_SQL,
    "trip_preview": TRIP_PREVIEW_SQL,
    "trip_quality_report": TRIP_QUALITY_REPORT_SQL,
    "daily_trip_refresh": DAILY_TRIP_REFRESH_SQL,
    "trip_fact_by_day_write": TRIP_FACT_BY_DAY_SQL,
    "trip_fact_month_replace": TRIP_FACT_SQL,
    "weather_doc_quarantine": WEATHER_DOC_QUARANTINE_SQL,
    "weather_duplicate_docs": WEATHER_DUPLICATE_DOCS_SQL,
    "weather_late_docs": WEATHER_LATE_DOCS_SQL,
    "weather_hour_gaps": WEATHER_HOUR_GAPS_SQL,
    "weather_coverage": WEATHER_COVERAGE_SQL,
    "dim_weather": DIM_WEATHER_SQL,
    "dim_weather_merge": DIM_WEATHER_SQL,
    "weather_stream_dim": DIM_WEATHER_SQL,
    "weather_polls_per_hour_stream": WEATHER_POLLS_PER_HOUR_SQL,
    "weather_stream_to_marts": TRIP_ENRICHED_ONE_WEATHER_SQL,
    "weather_quality_report": WEATHER_QUALITY_REPORT_SQL,
    "weather_null_profile": WEATHER_NULL_PROFILE_SQL,
    "weather_hourly_profile": WEATHER_HOURLY_PROFILE_SQL,
    "trip_enriched": TRIP_ENRICHED_SQL,
    "trip_summary_per_hour": TRIP_SUMMARY_PER_HOUR_SQL,
    "high_value_customers": HIGH_VALUE_CUSTOMERS_SQL,
    "marts_refresh": MARTS_REFRESH_SQL,
    "trip_enriched_one_weather": TRIP_ENRICHED_ONE_WEATHER_SQL,
    "trip_summary_per_hour_one_weather": TRIP_SUMMARY_PER_HOUR_ONE_WEATHER_SQL,
    "high_value_customers_one_weather": HIGH_VALUE_CUSTOMERS_ONE_WEATHER_SQL,
    "duration_distribution": DURATION_DISTRIBUTION_SQL,
    "tips_by_distance": TIPS_BY_DISTANCE_SQL,
    "busiest_hours": BUSIEST_HOURS_SQL,
    "distance_tip_correlation": DISTANCE_TIP_CORRELATION_SQL,
    "peak_temperature": PEAK_TEMPERATURE_SQL,
    "weather_demand_impact": WEATHER_DEMAND_IMPACT_SQL,
    "behaviour_by_weather": BEHAVIOUR_BY_WEATHER_SQL,
    "high_value_by_hour": HIGH_VALUE_BY_HOUR_SQL,
    "tips_by_weather": TIPS_BY_WEATHER_SQL,
    "hourly_trip_counts": HOURLY_TRIP_COUNTS_SQL,
    "daily_trip_summary": DAILY_TRIP_SUMMARY_SQL,
    "top_pickup_zones": TOP_PICKUP_ZONES_SQL,
    "tip_rate_by_borough": TIP_RATE_BY_BOROUGH_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "weekday_demand": WEEKDAY_DEMAND_SQL,
    "zone_hour_demand": ZONE_HOUR_DEMAND_SQL,
    "tips_by_hour_of_day": TIPS_BY_HOUR_OF_DAY_SQL,
    "dropoff_zone_misses": DROPOFF_ZONE_MISSES_SQL,
    "zone_pair_flows": ZONE_PAIR_FLOWS_SQL,
    "tips_by_borough_and_weather": TIPS_BY_BOROUGH_AND_WEATHER_SQL,
    "airport_demand_by_weather": AIRPORT_DEMAND_BY_WEATHER_SQL,
    "trips_before_period_by_month": TRIPS_BEFORE_PERIOD_BY_MONTH_SQL,
    "taxis_in_use_by_hour": TAXIS_IN_USE_BY_HOUR_SQL,
    "zone_taxi_balance": ZONE_TAXI_BALANCE_SQL,
    "zone_pair_flows_by_day": ZONE_PAIR_FLOWS_BY_DAY_SQL,
    "mart_reconciliation": MART_RECONCILIATION_SQL,
    "zone_demand_by_borough_hour": ZONE_DEMAND_BY_BOROUGH_HOUR_SQL,
    "tip_by_payment_and_weather": TIP_BY_PAYMENT_AND_WEATHER_SQL,
    "dashboard_cube": DASHBOARD_CUBE_SQL,
    "monthly_drift_check": MONTHLY_DRIFT_CHECK_SQL,
}
