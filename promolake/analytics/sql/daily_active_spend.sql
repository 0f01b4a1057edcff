SELECT date + day_no::INT AS active_on, channel_type, count(*) AS active_rows,
       count(*) FILTER (day_no = 0) AS started_rows,
       sum(if(acquisition_cost > 0, acquisition_cost::DOUBLE, 0) / duration) AS spend
FROM (SELECT *, unnest(range(duration)) AS day_no FROM {{named_facts}} WHERE duration BETWEEN 1 AND 366)
WHERE date IS NOT NULL GROUP BY ALL
