SELECT * REPLACE (conversion_rate::DOUBLE AS conversion_rate, roi::DOUBLE AS roi) FROM campaign_messages
