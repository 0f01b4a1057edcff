-- The accepted names of each dimension with their fixed ids.
SELECT dimension, generate_subscripts(names, 1)::BIGINT AS member_id, unnest(names) AS member_name
FROM (VALUES
    ('campaign_type', ['Email', 'Influencer', 'Display', 'Social Media', 'Search']),
    ('company', ['Innovate Industries', 'NexGen Systems', 'Alpha Innovations', 'DataTech Solutions', 'TechCorp']),
    ('audience', ['Men 18-24', 'Women 35-44', 'Men 25-34', 'All Ages', 'Women 25-34']),
    ('channel', ['Google Ads', 'YouTube', 'Facebook', 'Instagram', 'Email', 'Website']),
    ('language', ['Spanish', 'German', 'French', 'Mandarin', 'English']),
    ('customer_segment', ['Health & Wellness', 'Fashionistas', 'Outdoor Adventurers', 'Foodies', 'Tech Enthusiasts'])
) AS lists (dimension, names)
