WITH monthly AS (
    SELECT month_date, channel_type, sum(clicks)::BIGINT AS total_clicks
    FROM {{named_facts}} WHERE date IS NOT NULL AND clicks >= 0 GROUP BY ALL
)
SELECT this.*, last_month.total_clicks AS previous_month_clicks, last_year.total_clicks AS previous_year_clicks,
       (this.total_clicks - last_month.total_clicks) / nullif(last_month.total_clicks, 0) AS growth,
       this.total_clicks / nullif(sum(this.total_clicks) OVER (PARTITION BY this.month_date), 0) AS month_share,
       sum(this.total_clicks) OVER (
           PARTITION BY this.channel_type, year(this.month_date) ORDER BY this.month_date
       )::BIGINT AS year_to_date_clicks
FROM monthly AS this
LEFT JOIN monthly AS last_month ON last_month.channel_type IS NOT DISTINCT FROM this.channel_type
    AND last_month.month_date = this.month_date - INTERVAL 1 MONTH
LEFT JOIN monthly AS last_year ON last_year.channel_type IS NOT DISTINCT FROM this.channel_type
    AND last_year.month_date = this.month_date - INTERVAL 12 MONTH
