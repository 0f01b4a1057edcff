SELECT campaign_id, date,
       count(*) FILTER (engagement_score > 50) AS high_engagement_campaigns,
       count(*) FILTER (engagement_score <= 50) AS low_engagement_campaigns
FROM campaign_facts GROUP BY ALL
